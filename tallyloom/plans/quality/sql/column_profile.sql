-- Rows, nulls and distinct values in each column of the main raw tables.
WITH cells AS (
    SELECT 'feed_actions' AS table_name, *
    FROM (${column_counts} FROM feed_actions) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bookings', *
    FROM (${column_counts} FROM bookings) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'purchase_items', *
    FROM (${column_counts} FROM purchase_items) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, counts.rows AS row_count,
       counts.rows - counts.known AS null_count, counts.different AS distinct_count
FROM cells
