-- Check each order against its lines, and set aside those on which the two disagree.
WITH lines AS (
    SELECT order_id, count(*) AS scans, count(amount) AS priced, sum(amount) AS charged,
           sum(amount) FILTER (is_returned) AS returned
    FROM purchase_items
    GROUP BY 1
)
SELECT order_id, customer_id, order_date, amount AS order_amount, coalesce(scans, 0) AS line_count,
       coalesce(charged, 0) AS line_amount, coalesce(returned, 0) AS returned_amount,
       CASE WHEN orders.order_id IS NULL THEN 'no_order'
            WHEN scans IS NULL THEN 'no_lines'
            WHEN amount IS NULL OR priced < scans THEN 'missing_amount'
            WHEN amount <> charged THEN 'mismatch'
            ELSE 'matched' END AS status,
       CASE WHEN status IN ('mismatch', 'matched') THEN amount - charged END AS difference
FROM (SELECT DISTINCT * FROM purchases) orders FULL JOIN lines USING (order_id)
