-- Monthly revenue, orders, buyers and average order, with growth on the month before.
WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, count(*) AS order_count,
           count(DISTINCT customer_id) AS buyers, coalesce(sum(amount), 0) AS revenue,
           avg(amount) AS average_order
    FROM (SELECT DISTINCT * FROM purchases)
    GROUP BY 1
)
SELECT months.*, months.revenue::DOUBLE / nullif(earlier.revenue, 0) - 1 AS revenue_growth
FROM months LEFT JOIN months earlier ON earlier.month_start + INTERVAL 1 MONTH = months.month_start
