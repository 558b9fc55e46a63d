-- The change in clicks per view, allowing for the dependence among one user's events.
WITH units AS (
    SELECT *, sum(clicks) OVER arm / nullif(sum(views) OVER arm, 0) AS ratio
    FROM (${ab_unit_metrics})
    WINDOW arm AS (PARTITION BY variant)
), arms AS (
    SELECT variant, ratio, count(*) AS users,
           var_samp(clicks - ratio * views) / (count(*) * avg(views) ** 2) AS noise
    FROM units
    GROUP BY 1, 2
), tested AS (
    SELECT coalesce(max(users) FILTER (variant = 'control'), 0) AS control_users,
           coalesce(max(users) FILTER (variant = 'treatment'), 0) AS treatment_users,
           max(ratio) FILTER (variant = 'control') AS control_ratio,
           max(ratio) FILTER (variant = 'treatment') AS treatment_ratio,
           treatment_ratio - control_ratio AS difference,
           CASE WHEN count(noise) = 2 THEN sqrt(sum(noise)) END AS std_error,
           difference / nullif(std_error, 0) AS z
    FROM arms
)
SELECT *, (${normal_tail}) AS p_value FROM tested
