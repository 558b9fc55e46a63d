-- Orders in equal bins of their amount, with a bin each for underflow and overflow.
WITH bins AS (
    SELECT n::INT AS bin_number,
           (CASE WHEN n > 0 THEN 10 * (n - 1) END)::DECIMAL(18, 2) AS lower_edge,
           (CASE WHEN n < 21 THEN 10 * n END)::DECIMAL(18, 2) AS upper_edge
    FROM range(22) numbers (n)
)
SELECT *, (
    SELECT count(DISTINCT order_id) FROM purchases
    WHERE amount IS NOT NULL AND coalesce(amount >= lower_edge, true)
        AND coalesce(amount < upper_edge, true)
) AS order_count
FROM bins
