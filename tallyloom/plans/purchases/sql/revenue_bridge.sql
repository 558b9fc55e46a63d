-- Each month's revenue change from new, returning, growing, shrinking and lost customers.
WITH spending AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month_start,
           coalesce(sum(amount), 0) AS spend,
           month_start = min(month_start) OVER (PARTITION BY customer_id) AS is_first
    FROM (SELECT DISTINCT * FROM purchases WHERE customer_id IS NOT NULL)
    GROUP BY 1, 2
), earlier AS (
    SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, spend AS spent
    FROM spending
)
SELECT month_start, coalesce(sum(spend), 0) AS revenue,
       revenue - coalesce(sum(spent), 0) AS revenue_change,
       coalesce(sum(spend) FILTER (is_first), 0) AS new_revenue,
       coalesce(sum(spend) FILTER (NOT is_first AND spent IS NULL), 0) AS won_back_revenue,
       coalesce(sum(spend - spent) FILTER (spend > spent), 0) AS expanded_revenue,
       coalesce(sum(spend - spent) FILTER (spend < spent), 0) AS shrunk_revenue,
       coalesce(sum(-spent) FILTER (spend IS NULL), 0) AS lost_revenue
FROM spending FULL JOIN earlier USING (customer_id, month_start)
WHERE last_day(month_start) <= DATE '2024-03-31'
GROUP BY 1
