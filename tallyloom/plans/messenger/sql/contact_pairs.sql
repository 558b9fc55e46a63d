-- The contact graph: messages each way per pair of users, and whether both wrote.
SELECT least(sender_id, receiver_id) AS user_a, greatest(sender_id, receiver_id) AS user_b,
       count(*) FILTER (sender_id < receiver_id) AS a_to_b,
       count(*) FILTER (sender_id > receiver_id) AS b_to_a,
       a_to_b > 0 AND b_to_a > 0 AS is_mutual, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT * FROM messages WHERE sender_id <> receiver_id)
GROUP BY 1, 2
