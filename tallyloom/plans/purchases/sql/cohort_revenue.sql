-- Cumulative revenue per customer, by month of first order and months since.
WITH orders AS (
    SELECT customer_id, amount, date_trunc('month', order_date)::DATE AS month,
           min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM (SELECT DISTINCT * FROM purchases WHERE customer_id IS NOT NULL)
), grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(cohort_month, (SELECT max(month) FROM orders),
               INTERVAL 1 MONTH))::DATE AS month
    FROM orders
    GROUP BY 1
), months AS (
    SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
           count(DISTINCT customer_id) AS buyers, coalesce(sum(amount), 0) AS revenue
    FROM grid LEFT JOIN orders USING (cohort_month, month)
    GROUP BY 1, 2, 3
)
SELECT *, sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_revenue,
       cumulative_revenue::DOUBLE / cohort_size AS revenue_per_member
FROM months
