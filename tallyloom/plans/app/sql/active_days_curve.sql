-- How many of each month's users were active on one day, on two, and so on.
WITH months AS (
    SELECT date_trunc('month', activity_date)::DATE AS month_start, count(*)::INT AS active_days
    FROM (${app_daily_refresh})
    GROUP BY user_id, month_start
)
SELECT month_start, active_days, count(*) AS users,
       sum(count(*)) OVER (PARTITION BY month_start ORDER BY active_days DESC)
           / sum(count(*)) OVER (PARTITION BY month_start) AS share_at_least
FROM months
GROUP BY 1, 2
