-- The revenue effect within each user segment, corrected for testing many at once.
WITH samples AS (
    SELECT segment AS part, variant, revenue AS value
    FROM (${ab_unit_metrics}) LEFT JOIN user_profiles USING (user_id)
), tests AS MATERIALIZED (
    SELECT *, p_value * count(p_value) OVER () / row_number() OVER (ORDER BY p_value NULLS LAST)
               AS scaled
    FROM (${welch_by_part})
), adjusted AS (
    SELECT part AS segment, control_users, treatment_users, difference, t, p_value,
           (SELECT min(scaled) FROM tests larger WHERE larger.p_value >= tests.p_value)
               AS adjusted_p
    FROM tests
)
SELECT *, adjusted_p < 0.05 AS significant FROM adjusted
