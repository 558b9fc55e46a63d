-- Products that are bought together, with support, confidence and lift.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets,
           count(DISTINCT order_id) OVER () AS n
    FROM (SELECT DISTINCT order_id, product_id FROM purchase_items WHERE product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       pair_orders / a.n AS support, pair_orders / a.baskets AS confidence_a_to_b,
       pair_orders / b.baskets AS confidence_b_to_a, confidence_a_to_b / (b.baskets / a.n) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets, a.n
HAVING count(*) >= 3
