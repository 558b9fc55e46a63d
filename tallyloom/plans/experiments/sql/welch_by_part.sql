-- Welch's test for each part of the enclosing query's samples (part, variant, value).
WITH arms AS (
    SELECT part, count(*) FILTER (variant = 'control') AS control_users,
           count(*) FILTER (variant = 'treatment') AS treatment_users,
           avg(value) FILTER (variant = 'control') AS control_mean,
           avg(value) FILTER (variant = 'treatment') AS treatment_mean,
           var_samp(value) FILTER (variant = 'control') / control_users AS a,
           var_samp(value) FILTER (variant = 'treatment') / treatment_users AS b
    FROM samples
    GROUP BY 1
), statistics AS (
    SELECT * EXCLUDE (a, b), treatment_mean - control_mean AS difference,
           difference / sqrt(nullif(a + b, 0)) AS t,
           nullif(a + b, 0) ** 2 / (a * a / (control_users - 1) + b * b / (treatment_users - 1))
               AS degrees_of_freedom
    FROM arms
)
SELECT *, (${student_tail}) AS p_value FROM statistics
