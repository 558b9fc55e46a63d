-- Each product's most frequent brand and category, in their most frequent spelling.
WITH sold AS (
    FROM purchase_items WHERE product_id IS NOT NULL
), votes AS (
    SELECT *, lower(nfc_normalize(trim(spelling, ' '))) AS label
    FROM (
        SELECT product_id, 'brand' AS field, brand AS spelling FROM sold
        UNION ALL SELECT product_id, 'category', category FROM sold
    )
    WHERE label != ''
), standards AS (
    SELECT field, label, spelling AS standard
    FROM votes
    GROUP BY field, label, spelling
    QUALIFY row_number() OVER (PARTITION BY field, label ORDER BY count(*) DESC, spelling) = 1
), winners AS (
    SELECT product_id, field, standard
    FROM votes JOIN standards USING (field, label)
    GROUP BY product_id, field, standard
    QUALIFY row_number() OVER (PARTITION BY product_id, field ORDER BY count(*) DESC, standard) = 1
)
SELECT sold.product_id, b.standard AS brand, c.standard AS category, count(*) AS line_count,
       count(*) FILTER (
           sold.brand IS DISTINCT FROM b.standard OR sold.category IS DISTINCT FROM c.standard
       ) AS corrected_lines
FROM sold
LEFT JOIN winners AS b ON b.product_id = sold.product_id AND b.field = 'brand'
LEFT JOIN winners AS c ON c.product_id = sold.product_id AND c.field = 'category'
GROUP BY 1, 2, 3
