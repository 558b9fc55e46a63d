-- Bring the stored activity per user and day up to date, one load after another.
WITH actions AS (
    SELECT event_id, user_id, ts, action, false AS is_message
    FROM feed_actions WHERE user_id IS NOT NULL
    UNION
    SELECT message_id, sender_id, ts, NULL, true FROM messages
)
SELECT user_id, ts::DATE AS activity_date, count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'like') AS likes, count(*) FILTER (is_message) AS messages_sent,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM actions
GROUP BY 1, 2
