-- Daily messages, senders, receivers and messages per sender.
SELECT ts::DATE AS activity_date, count(DISTINCT message_id) AS messages,
       count(DISTINCT sender_id) AS senders, count(DISTINCT receiver_id) AS receivers,
       count(DISTINCT message_id) / senders AS messages_per_sender
FROM messages
GROUP BY 1
