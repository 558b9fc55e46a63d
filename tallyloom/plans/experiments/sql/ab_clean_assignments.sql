-- The assignment log with one row per user, less those who saw several variants.
SELECT user_id, any_value(variant) AS variant, min(assigned_at) AS assigned_at,
       count(DISTINCT assigned_at) AS times_assigned
FROM assignments
GROUP BY 1
HAVING count(DISTINCT assignments.variant) = 1
