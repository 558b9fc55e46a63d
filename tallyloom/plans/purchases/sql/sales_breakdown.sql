-- Units, revenue and returns by category and brand, with subtotals and a grand total.
SELECT grouping(category, brand)::INT AS grouping_level, category, brand, count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS revenue,
       avg(is_returned::INT) AS return_share
FROM purchase_items
GROUP BY ROLLUP (category, brand)
