-- Alerts on hours whose views or likes stray from the same hour of the past week.
WITH events AS (
    SELECT DISTINCT event_id, action, date_trunc('hour', ts) AS window_start FROM feed_actions
), hours AS (
    SELECT window_start, count(*) FILTER (action = 'view') AS views,
           count(*) FILTER (action = 'like') AS likes
    FROM (
        SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 HOUR))
        FROM events
    ) calendar (window_start)
    LEFT JOIN events USING (window_start)
    GROUP BY 1
), judged AS (
    SELECT *, quantile_cont(observed, [0.25, 0.75]) OVER past AS q
    FROM hours UNPIVOT (observed FOR metric IN (views, likes))
    WINDOW past AS (
        PARTITION BY metric, hour(window_start)
        ORDER BY window_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER past = 7
)
SELECT metric, window_start, observed, q[1] - 3 * (q[2] - q[1]) AS lower_bound,
       q[2] + 3 * (q[2] - q[1]) AS upper_bound,
       if(observed < lower_bound, 'low', 'high') AS direction
FROM judged
WHERE observed < lower_bound OR observed > upper_bound
