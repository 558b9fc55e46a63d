-- Repeats, late arrivals, clock errors and missing users in each event log, per day.
WITH logs AS (
    SELECT 'feed_actions' AS log_name, event_id, user_id, ts, received_at FROM feed_actions
    UNION ALL SELECT 'messages', message_id, receiver_id, ts, received_at FROM messages
    UNION ALL SELECT 'site_events', event_id, user_id, ts, received_at FROM site_events
)
SELECT log_name, ts::DATE AS event_date, count(*) AS deliveries,
       count(DISTINCT event_id) AS event_count,
       count(DISTINCT event_id) FILTER (user_id IS NULL) AS missing_user,
       count(DISTINCT event_id) FILTER (received_at > ts + INTERVAL 1 HOUR) AS late_events,
       count(DISTINCT event_id) FILTER (received_at < ts) AS clock_ahead_events,
       max(epoch_us(received_at) - epoch_us(ts)) AS max_delay_us
FROM logs
GROUP BY 1, 2
