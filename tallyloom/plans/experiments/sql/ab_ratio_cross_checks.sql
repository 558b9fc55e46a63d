-- Clicks per view tested per user, smoothed, linearised and in buckets, side by side.
WITH units AS (
    SELECT *, sum(clicks) OVER () / nullif(sum(views) OVER (), 0) AS overall,
           sum(clicks) FILTER (variant = 'control') OVER ()
               / nullif(sum(views) FILTER (variant = 'control') OVER (), 0) AS in_control
    FROM (${ab_unit_metrics})
), candidates (part, variant, value) AS (
    SELECT 'per_user', variant, clicks / nullif(views, 0) FROM units
    UNION ALL SELECT 'smoothed', variant, (clicks + 5 * overall) / (views + 5) FROM units
    UNION ALL SELECT 'linearised', variant, clicks - in_control * views FROM units
    UNION ALL SELECT 'bucketed', variant, sum(clicks) / nullif(sum(views), 0) FROM units
              GROUP BY variant, ('0x' || md5('bucket:' || user_id)[1:8])::BIGINT % 50
), samples AS (
    SELECT * FROM candidates WHERE value IS NOT NULL
)
SELECT * RENAME (part AS method, control_users AS control_values,
           treatment_users AS treatment_values)
FROM (${welch_by_part})
