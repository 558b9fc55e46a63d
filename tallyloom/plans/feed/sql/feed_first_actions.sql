-- Each user's first action of each kind on each post.
SELECT user_id, post_id, action, event_id, ts, received_at,
       count(*) OVER (PARTITION BY user_id, post_id, action) AS occurrences
FROM (SELECT DISTINCT * FROM feed_actions)
QUALIFY row_number() OVER (PARTITION BY user_id, post_id, action ORDER BY ts, event_id) = 1
