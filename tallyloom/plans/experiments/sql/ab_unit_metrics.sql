-- Each experiment user's views, clicks, revenue and conversion after assignment.
SELECT user_id, variant, assigned_at, count(*) FILTER (step = 'view') AS views,
       count(*) FILTER (step = 'click') AS clicks, count(*) FILTER (step = 'purchase') AS purchases,
       coalesce(sum(revenue) FILTER (step = 'purchase'), 0) AS revenue, purchases > 0 AS converted
FROM (${unit_events})
GROUP BY 1, 2, 3
