-- User sessions across the feed and the messenger, built from both streams.
WITH events AS (
    SELECT true AS in_feed, event_id, user_id, ts, received_at FROM feed_actions
    UNION
    SELECT false, message_id, sender_id, ts, received_at FROM messages
), gaps AS (
    SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS previous_ts,
           coalesce(ts > previous_ts + INTERVAL 30 MINUTE, true) AS starts
    FROM events
    WHERE user_id IS NOT NULL
      AND ts BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 24 HOUR
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY ts) AS number FROM gaps
)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) FILTER (in_feed) AS feed_events,
       count(*) FILTER (NOT in_feed) AS messages_sent
FROM numbered
GROUP BY user_id, number
