-- The running experiment's users, conversions and revenue per arm and day.
SELECT variant, assigned_at::DATE AS assignment_date, count(*) AS users,
       count(*) FILTER (converted) AS conversions, sum(revenue) AS revenue
FROM (${ab_unit_metrics})
GROUP BY 1, 2
