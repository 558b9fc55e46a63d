-- A conversion test that may be read every day, so that the experiment can stop early.
WITH units AS (${ab_unit_metrics}),
days AS (
    SELECT assignment_date, count(*) FILTER (variant = 'control') AS control_users,
           count(*) FILTER (variant = 'treatment') AS treatment_users,
           avg(converted::INT) FILTER (variant = 'control') AS a,
           avg(converted::INT) FILTER (variant = 'treatment') AS b,
           a * (1 - a) / control_users + b * (1 - b) / treatment_users AS v,
           if(v > 0, sqrt(v / (v + 0.0004)) * exp(0.0004 * (b - a) ** 2 / (2 * v * (v + 0.0004))),
               1) AS evidence
    FROM (SELECT DISTINCT assigned_at::DATE AS assignment_date FROM units)
    JOIN units ON assigned_at::DATE <= assignment_date
    GROUP BY 1
)
SELECT assignment_date, control_users, treatment_users, b - a AS difference,
       least(1, min(1 / evidence) OVER (ORDER BY assignment_date)) AS always_valid_p,
       always_valid_p < 0.05 AS can_stop
FROM days
