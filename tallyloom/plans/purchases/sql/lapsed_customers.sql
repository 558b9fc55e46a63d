-- Past buyers who haven't ordered for a long time, for winning them back.
SELECT customer_id, order_date AS last_order_date,
       DATE '2024-03-31' - order_date AS days_since_last,
       order_id AS last_order_id, amount AS last_amount,
       coalesce(sum(amount) OVER (PARTITION BY customer_id), 0) AS spend
FROM (SELECT DISTINCT * FROM purchases)
WHERE customer_id IS NOT NULL AND order_date <= DATE '2024-03-31'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) = 1
    AND days_since_last > 180
