-- Each customer's favourite brand and how much of their buying it takes.
WITH brands AS (
    SELECT customer_id, brand, count(*) AS lines
    FROM purchase_items JOIN (SELECT DISTINCT order_id, customer_id FROM purchases) USING (order_id)
    WHERE brand IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT customer_id, sum(lines)::BIGINT AS line_count, count(*) AS brand_count,
       first(brand ORDER BY lines DESC, brand) AS top_brand, max(lines) AS top_brand_lines,
       top_brand_lines / line_count AS loyalty
FROM brands
GROUP BY 1
