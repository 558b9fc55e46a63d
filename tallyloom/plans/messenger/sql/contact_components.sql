-- The separate networks of users who are joined by mutual messaging.
WITH RECURSIVE links AS (
    SELECT sender_id AS a, receiver_id AS b FROM messages WHERE sender_id <> receiver_id
    INTERSECT
    SELECT receiver_id, sender_id FROM messages
), reached (user_id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = user_id WHERE b > origin
)
SELECT user_id, min(origin) AS component_id,
       count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached
GROUP BY 1
