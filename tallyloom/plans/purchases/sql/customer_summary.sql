-- Each customer's orders, spend, first and last purchase, and the days since.
SELECT customer_id, count(*) AS order_count, coalesce(sum(amount), 0) AS spend,
       avg(amount) AS average_order, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, DATE '2024-03-31' - last_order_date AS days_since_last
FROM (SELECT DISTINCT * FROM purchases)
WHERE customer_id IS NOT NULL AND order_date <= DATE '2024-03-31'
GROUP BY 1
