-- Each user's feed activity, cut into sessions at long pauses.
WITH gaps AS (
    SELECT user_id, event_id, ts,
           coalesce(ts > lag(ts) OVER timeline + INTERVAL 30 MINUTE, true) AS starts
    FROM (SELECT DISTINCT * FROM feed_actions WHERE user_id IS NOT NULL)
    WINDOW timeline AS (PARTITION BY user_id ORDER BY ts, event_id)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY ts, event_id)
               AS session_number
    FROM gaps
)
SELECT user_id, session_number, min(ts) AS first_ts, max(ts) AS last_ts,
       epoch_us(last_ts) - epoch_us(first_ts) AS duration_us, count(*) AS event_count
FROM numbered
GROUP BY 1, 2
