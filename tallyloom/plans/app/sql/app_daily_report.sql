-- Daily users, views, likes and messages, each against the day and the week before.
WITH actions AS (
    SELECT event_id, user_id, ts, action, false AS is_message FROM feed_actions
    UNION
    SELECT message_id, sender_id, ts, NULL, true FROM messages
), daily AS (
    SELECT ts::DATE AS report_date, count(DISTINCT user_id) AS users,
           count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
           count(*) FILTER (is_message) AS messages
    FROM actions
    GROUP BY 1
)
SELECT today.*,
       today.users / nullif(day_ago.users, 0) - 1 AS users_change_1d,
       today.users / nullif(week_ago.users, 0) - 1 AS users_change_7d,
       today.views / nullif(day_ago.views, 0) - 1 AS views_change_1d,
       today.views / nullif(week_ago.views, 0) - 1 AS views_change_7d,
       today.likes / nullif(day_ago.likes, 0) - 1 AS likes_change_1d,
       today.likes / nullif(week_ago.likes, 0) - 1 AS likes_change_7d,
       today.messages / nullif(day_ago.messages, 0) - 1 AS messages_change_1d,
       today.messages / nullif(week_ago.messages, 0) - 1 AS messages_change_7d
FROM daily today
LEFT JOIN daily day_ago ON day_ago.report_date = today.report_date - 1
LEFT JOIN daily week_ago ON week_ago.report_date = today.report_date - 7
