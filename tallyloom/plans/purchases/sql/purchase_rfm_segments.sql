-- Customers scored from 1 to 5 on recency, frequency and spend.
-- A value lies above the cut at a position exactly if more customers than that position lie below it.
WITH placed AS (
    SELECT customer_id, days_since_last AS recency_days, order_count, spend,
           count(*) OVER () - 1 AS last_position,
           rank() OVER (ORDER BY days_since_last) - 1 AS r_below,
           rank() OVER (ORDER BY order_count) - 1 AS f_below,
           rank() OVER (ORDER BY spend) - 1 AS m_below
    FROM (${customer_summary})
)
SELECT customer_id, recency_days, order_count, spend,
       (5 - len([n FOR n IN [1, 2, 3, 4] IF 5 * r_below > n * last_position]))::INT AS r_score,
       (1 + len([n FOR n IN [1, 2, 3, 4] IF 5 * f_below > n * last_position]))::INT AS f_score,
       (1 + len([n FOR n IN [1, 2, 3, 4] IF 5 * m_below > n * last_position]))::INT AS m_score,
       concat(r_score, f_score, m_score) AS rfm_segment
FROM placed
