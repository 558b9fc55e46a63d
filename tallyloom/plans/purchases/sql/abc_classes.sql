-- Products classed A, B or C by their place in the cumulative revenue.
WITH products AS (
    SELECT product_id, coalesce(sum(amount), 0) AS revenue
    FROM purchase_items
    WHERE product_id IS NOT NULL
    GROUP BY 1
), placed AS (
    SELECT *, sum(revenue) OVER () AS everything,
           sum(revenue) OVER (ORDER BY revenue DESC) - sum(revenue) OVER (PARTITION BY revenue)
               AS above
    FROM products
)
SELECT product_id, revenue,
       CASE WHEN everything > 0 THEN above::DOUBLE / everything END AS share_above,
       CASE WHEN everything <= 0 THEN NULL
            WHEN above * 100 < everything * 80 THEN 'A'
            WHEN above * 100 < everything * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM placed
