-- Whether the new website changes the mean revenue per user.
WITH samples AS (
    SELECT 0 AS part, variant, revenue AS value FROM (${ab_unit_metrics})
    UNION ALL SELECT 0, NULL, NULL
)
SELECT * EXCLUDE (part) FROM (${welch_by_part})
