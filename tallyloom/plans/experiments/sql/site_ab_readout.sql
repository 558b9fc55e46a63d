-- Does the new website convert better than the old one?
WITH arms AS (
    SELECT (SELECT count(DISTINCT user_id) FROM assignments) - count(*) AS excluded_users,
           count(*) FILTER (variant = 'control') AS control_users,
           count(*) FILTER (variant = 'control' AND converted) AS control_conversions,
           control_conversions / nullif(control_users, 0) AS control_rate,
           count(*) FILTER (variant = 'treatment') AS treatment_users,
           count(*) FILTER (variant = 'treatment' AND converted) AS treatment_conversions,
           treatment_conversions / nullif(treatment_users, 0) AS treatment_rate,
           treatment_rate - control_rate AS difference, avg(converted::INT) AS pooled,
           pooled * (1 - pooled) * (1 / control_users + 1 / treatment_users) AS pooled_variance,
           difference / nullif(sqrt(pooled_variance), 0) AS z,
           1.959963984540054 * sqrt(
               control_rate * (1 - control_rate) / control_users
               + treatment_rate * (1 - treatment_rate) / treatment_users
           ) AS margin
    FROM (${ab_unit_metrics})
)
SELECT * EXCLUDE (pooled, pooled_variance, margin),
       difference - margin AS ci_low, difference + margin AS ci_high,
       if(p_value < 0.05, if(difference > 0, 'better', 'worse'), 'inconclusive') AS verdict
FROM (SELECT *, (${normal_tail}) AS p_value FROM arms)
