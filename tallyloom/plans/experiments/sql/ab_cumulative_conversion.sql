-- Each arm's running conversion rate as the experiment enrols users.
WITH daily AS (
    SELECT variant, assigned_at::DATE AS assignment_date, count(*) AS new_users,
           count(*) FILTER (converted) AS conversions
    FROM (${ab_unit_metrics})
    GROUP BY 1, 2
)
SELECT variant, assignment_date, new_users,
       (sum(new_users) OVER so_far)::BIGINT AS cumulative_users,
       (sum(conversions) OVER so_far)::BIGINT AS cumulative_conversions,
       cumulative_conversions / cumulative_users AS cumulative_rate
FROM daily
WINDOW so_far AS (PARTITION BY variant ORDER BY assignment_date)
