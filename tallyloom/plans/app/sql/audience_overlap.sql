-- Daily users of only the feed, only the messenger, and both.
WITH feed AS (
    SELECT DISTINCT user_id, ts::DATE AS activity_date FROM feed_actions WHERE user_id IS NOT NULL
), messenger AS (
    SELECT DISTINCT sender_id AS user_id, ts::DATE AS activity_date FROM messages
)
SELECT activity_date, count(*) FILTER (messenger.user_id IS NULL) AS feed_only,
       count(*) FILTER (feed.user_id IS NULL) AS messenger_only,
       count(*) FILTER (feed.user_id = messenger.user_id) AS both_services
FROM feed FULL JOIN messenger USING (user_id, activity_date)
GROUP BY 1
