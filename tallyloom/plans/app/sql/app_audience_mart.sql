-- Daily feed and messenger use by operating system, acquisition channel and age band.
WITH actions AS (
    SELECT 'feed' AS role, event_id, user_id, ts, action, NULL::BIGINT AS contact FROM feed_actions
    UNION SELECT 'sender', message_id, sender_id, ts, NULL, receiver_id FROM messages
    UNION SELECT 'receiver', message_id, receiver_id, ts, NULL, NULL FROM messages
), sliced AS (
    SELECT actions.*, unnest(['os', 'channel', 'age_band']) AS dimension,
           unnest([os, channel, CASE WHEN age BETWEEN 14 AND 24 THEN '14-24'
                                     WHEN age BETWEEN 25 AND 34 THEN '25-34'
                                     WHEN age BETWEEN 35 AND 49 THEN '35-49'
                                     WHEN age BETWEEN 50 AND 100 THEN '50-100' END]) AS label
    FROM actions LEFT JOIN user_profiles USING (user_id)
    WHERE user_id IS NOT NULL
)
SELECT ts::DATE AS activity_date, dimension, coalesce(label, 'unknown') AS slice,
       count(DISTINCT user_id) FILTER (role <> 'receiver') AS active_users,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       count(*) FILTER (role = 'sender') AS messages_sent,
       count(*) FILTER (role = 'receiver') AS messages_received,
       count(DISTINCT (user_id, contact)) FILTER (contact IS NOT NULL) AS contacts_written
FROM sliced
GROUP BY 1, 2, 3
