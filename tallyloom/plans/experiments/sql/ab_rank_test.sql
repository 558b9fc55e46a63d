-- Revenue per user compared by ranks, so that outliers don't decide the result.
WITH ranked AS (
    SELECT variant, count(*) OVER (PARTITION BY revenue) AS ties,
           rank() OVER (ORDER BY revenue) + (ties - 1) / 2 AS mid_rank
    FROM (${ab_unit_metrics})
), sums AS (
    SELECT count(*) FILTER (variant = 'control') AS m, count(*) FILTER (variant = 'treatment') AS n,
           CASE WHEN m > 0 THEN sum(mid_rank) FILTER (variant = 'treatment') - n * (n + 1) / 2 END
               AS u,
           m * n / 12 * (m + n + 1 - sum(ties * ties - 1) / ((m + n) * (m + n - 1))) AS spread,
           (u - m * n / 2) / sqrt(nullif(spread, 0)) AS z
    FROM ranked
)
SELECT m AS control_users, n AS treatment_users, u, u / (m * n) AS superiority, z,
       (${normal_tail}) AS p_value
FROM sums
