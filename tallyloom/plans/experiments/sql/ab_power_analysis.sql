-- The smallest effect that each metric can show, and how long finding a given one takes.
WITH baselines AS (
    SELECT metric, count(*) AS users, avg(value) AS baseline, stddev_samp(value) AS stddev,
           max(assigned_at::DATE) - min(assigned_at::DATE) + 1 AS days,
           (1.959963984540054 + 0.8416212335729143) * sqrt(2) * stddev / nullif(abs(baseline), 0)
               AS noise
    FROM (
        SELECT assigned_at, unnest(['converted', 'revenue', 'clicks', 'views']) AS metric,
               unnest([converted::DOUBLE, revenue::DOUBLE, clicks, views]) AS value
        FROM (${ab_unit_metrics})
        WHERE variant = 'control'
    )
    GROUP BY 1
)
SELECT metric, users, baseline, stddev, noise / sqrt(users) AS detectable_lift,
       ceil((noise / 0.05) ** 2)::BIGINT AS users_needed,
       ceil(users_needed / users * days)::BIGINT AS days_needed
FROM baselines
