-- The time from each message to the next one in the opposite direction.
WITH sent AS (SELECT DISTINCT * FROM messages WHERE sender_id <> receiver_id)
SELECT sent.message_id, sent.sender_id, sent.receiver_id, sent.ts, reply.message_id AS reply_id,
       epoch_us(reply.ts) - epoch_us(sent.ts) AS latency_us
FROM sent
LEFT JOIN sent reply
  ON reply.sender_id = sent.receiver_id AND reply.receiver_id = sent.sender_id
 AND (reply.ts, reply.message_id) > (sent.ts, sent.message_id)
QUALIFY row_number() OVER (PARTITION BY sent.message_id ORDER BY reply.ts, reply.message_id) = 1
