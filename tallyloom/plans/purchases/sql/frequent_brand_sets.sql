-- All sets of brands, of any size, that often share a basket.
WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, brand FROM purchase_items WHERE brand IS NOT NULL
), total AS (
    SELECT count(DISTINCT order_id) AS n FROM members
), sets (brands, last_brand, set_size, orders) AS (
    SELECT brand, brand, 1, list(order_id)
    FROM members
    GROUP BY brand
    HAVING count(*) >= 5 AND 200 * count(*) >= (SELECT n FROM total)
    UNION ALL
    SELECT brands || '|' || brand, brand, set_size + 1, list(order_id)
    FROM (SELECT brands, last_brand, set_size, unnest(orders) AS order_id FROM sets)
    JOIN members USING (order_id)
    WHERE brand > last_brand
    GROUP BY brands, brand, set_size
    HAVING count(*) >= 5 AND 200 * count(*) >= (SELECT n FROM total)
)
SELECT brands, set_size, len(orders) AS baskets, len(orders) / (SELECT n FROM total) AS support
FROM sets
