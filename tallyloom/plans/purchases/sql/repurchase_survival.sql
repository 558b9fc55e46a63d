-- How long new customers take to buy again, allowing for those who haven't had the time.
WITH customers AS (
    SELECT list_sort(list(DISTINCT order_date)) AS days
    FROM purchases
    WHERE customer_id IS NOT NULL AND order_date <= DATE '2024-03-31'
    GROUP BY customer_id
), waits AS (
    SELECT year(days[1])::INT AS cohort_year, days[2] IS NOT NULL AS came_back,
           coalesce(days[2], DATE '2024-03-31') - days[1] AS duration_days
    FROM customers
), durations AS (
    SELECT cohort_year, duration_days,
           (sum(count(*)) OVER (PARTITION BY cohort_year ORDER BY duration_days DESC))::BIGINT
               AS at_risk,
           count(*) FILTER (came_back) AS repurchased, count(*) FILTER (NOT came_back) AS censored
    FROM waits
    GROUP BY 1, 2
)
SELECT *, product(1 - repurchased / at_risk) OVER (PARTITION BY cohort_year ORDER BY duration_days)
           AS not_yet_share
FROM durations
