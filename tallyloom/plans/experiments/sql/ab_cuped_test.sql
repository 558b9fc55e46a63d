-- The revenue test, sharpened by each user's spending before the experiment.
WITH units AS (
    SELECT variant, revenue::DOUBLE AS y, (
        SELECT coalesce(sum(earlier.revenue), 0)::DOUBLE
        FROM (SELECT DISTINCT * FROM site_events WHERE step = 'purchase') earlier
        WHERE earlier.user_id = unit.user_id AND ts >= assigned_at - INTERVAL 28 DAY
            AND ts < assigned_at
    ) AS x
    FROM (${ab_unit_metrics}) unit
), slope AS (
    SELECT coalesce(covar_samp(x, y) / nullif(var_samp(x), 0), 0) AS theta FROM units
), arms AS (
    SELECT if(variant = 'treatment', 1, -1) AS side, avg(y) AS raw, avg(adjusted) AS adjusted_mean,
           var_samp(adjusted) / count(*) AS noise
    FROM (SELECT *, y - (SELECT theta FROM slope) * x AS adjusted FROM units)
    GROUP BY 1
), tested AS (
    SELECT (SELECT theta FROM slope) AS theta,
           CASE WHEN count(*) = 2 THEN sum(side * raw) END AS raw_difference,
           CASE WHEN count(*) = 2 THEN sum(side * adjusted_mean) END AS adjusted_difference,
           CASE WHEN count(noise) = 2 THEN sqrt(sum(noise)) END AS std_error,
           adjusted_difference / nullif(std_error, 0) AS z
    FROM arms
)
SELECT *, (${normal_tail}) AS p_value FROM tested
