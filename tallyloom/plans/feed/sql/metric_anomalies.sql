-- Days on which an operating system's users, views or likes leave the past week's range.
WITH events AS (
    SELECT DISTINCT event_id, user_id, action, ts::DATE AS metric_date,
           coalesce(os, 'unknown') AS os
    FROM feed_actions LEFT JOIN user_profiles USING (user_id)
    WHERE user_id IS NOT NULL
), grid AS (
    SELECT os, unnest((SELECT generate_series(min(metric_date), max(metric_date), INTERVAL 1 DAY)
               FROM events))::DATE AS metric_date
    FROM (SELECT DISTINCT os FROM events)
), daily AS (
    SELECT os, metric_date, count(DISTINCT user_id) AS users,
           count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes
    FROM grid LEFT JOIN events USING (os, metric_date)
    GROUP BY 1, 2
), judged AS (
    SELECT *, CASE WHEN count(*) OVER past = 7
               THEN quantile_cont(observed, [0.25, 0.75]) OVER past END AS q
    FROM daily UNPIVOT (observed FOR metric IN (users, views, likes))
    WINDOW past AS (
        PARTITION BY metric, os ORDER BY metric_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
)
SELECT metric, os, metric_date, observed,
       q[1] - 1.5 * (q[2] - q[1]) AS lower_bound, q[2] + 1.5 * (q[2] - q[1]) AS upper_bound,
       observed < lower_bound OR observed > upper_bound AS is_anomaly
FROM judged
