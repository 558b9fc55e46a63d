-- The false alarm rate of the revenue test, from splitting the control arm against itself.
WITH samples AS (
    SELECT part, if(md5('aa' || part || ':' || user_id) < '8', 'control', 'treatment') AS variant,
           revenue AS value
    FROM (SELECT user_id, revenue, unnest(range(1, 201)) AS part
        FROM (${ab_unit_metrics}) WHERE variant = 'control')
    UNION ALL SELECT unnest(range(1, 201)), NULL, NULL
)
SELECT part::INT AS replicate, control_users AS users_a, treatment_users AS users_b, t, p_value,
       count(*) FILTER (p_value < 0.05) OVER () / 200 AS false_alarm_rate
FROM (${welch_by_part})
