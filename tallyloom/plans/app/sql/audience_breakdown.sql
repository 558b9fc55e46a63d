-- Users and actions by segment, country and operating system, with all subtotals.
WITH actions AS (
    SELECT true AS in_feed, event_id, user_id FROM feed_actions WHERE user_id IS NOT NULL
    UNION
    SELECT false, message_id, sender_id FROM messages
)
SELECT grouping(segment, country, os)::INT AS grouping_level, segment, country, os,
       count(DISTINCT user_id) AS active_users, count(*) FILTER (in_feed) AS feed_events,
       count(*) FILTER (NOT in_feed) AS messages_sent
FROM actions LEFT JOIN user_profiles USING (user_id)
GROUP BY CUBE (segment, country, os)
HAVING count(*) > 0
