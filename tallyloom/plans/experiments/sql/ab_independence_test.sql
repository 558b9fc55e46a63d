-- Whether the furthest step that users reach depends on the variant.
WITH units AS (
    SELECT variant, coalesce(max(list_position(['view', 'click', 'signup', 'purchase'], step)), 0)
               AS category
    FROM (${unit_events})
    GROUP BY user_id, variant
), cells AS (
    SELECT count(*) AS observed,
           sum(count(*)) OVER (PARTITION BY variant) * sum(count(*)) OVER (PARTITION BY category)
               / sum(count(*)) OVER () AS expected
    FROM units
    GROUP BY variant, category
), shape AS (
    -- An empty cell adds its expected count, which is what the filled cells leave over.
    SELECT count(*) AS users,
           (SELECT sum((observed - expected) ** 2 / expected + observed - expected) FROM cells)
               AS statistic,
           CASE WHEN count(DISTINCT variant) = 2
               THEN nullif(count(DISTINCT category) - 1, 0)::INT END AS degrees
    FROM units
), tested AS (
    SELECT *, CASE WHEN degrees > 0 THEN greatest(statistic, 0) END AS x, sqrt(x) AS z FROM shape
)
SELECT users, x AS chi_square, degrees AS degrees_of_freedom,
       CASE degrees WHEN 1 THEN tail
                    WHEN 2 THEN exp(-x / 2)
                    WHEN 3 THEN tail + sqrt(2 * x / pi()) * exp(-x / 2)
                    WHEN 4 THEN (1 + x / 2) * exp(-x / 2) END AS p_value,
       sqrt(x / users) AS cramers_v
FROM (SELECT *, (${normal_tail}) AS tail FROM tested)
