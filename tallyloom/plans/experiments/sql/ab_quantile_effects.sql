-- Deciles of revenue per buyer in each arm: does the site move small or large spenders?
WITH arms AS (
    SELECT variant, list(revenue::DECIMAL(30, 2) ORDER BY revenue) AS sorted,
           unnest(range(1, 10)) AS decile
    FROM (${ab_unit_metrics})
    WHERE converted
    GROUP BY 1
), found AS (
    SELECT variant, decile, decile * (len(sorted) - 1) AS tenths, sorted[tenths // 10 + 1] AS low,
           low + (sorted[(tenths + 9) // 10 + 1] - low) * (tenths % 10)::TINYINT * 0.1 AS amount
    FROM arms
)
SELECT decile::INT AS decile,
       (max(amount) FILTER (variant = 'control'))::DECIMAL(38, 3) AS control_revenue,
       (max(amount) FILTER (variant = 'treatment'))::DECIMAL(38, 3) AS treatment_revenue,
       treatment_revenue - control_revenue AS difference
FROM range(1, 10) deciles (decile) LEFT JOIN found USING (decile)
GROUP BY 1
