-- The ordered funnel from view to click to purchase, for each arm.
WITH events AS (${unit_events}),
viewed AS (
    SELECT *, min(ts) FILTER (step = 'view') OVER (PARTITION BY user_id) AS t1 FROM events
), clicked AS (
    SELECT *, min(ts) FILTER (step = 'click' AND ts > t1) OVER (PARTITION BY user_id) AS t2
    FROM viewed
), arms AS (
    SELECT variant, [count(DISTINCT user_id), count(DISTINCT user_id) FILTER (t1 IS NOT NULL),
                     count(DISTINCT user_id) FILTER (t2 IS NOT NULL),
                     count(DISTINCT user_id) FILTER (step = 'purchase' AND ts > t2)] AS reached,
           unnest([1, 2, 3]) AS step_number, unnest(['view', 'click', 'purchase']) AS step_name
    FROM (VALUES ('control'), ('treatment')) planned (variant) LEFT JOIN clicked USING (variant)
    GROUP BY 1
)
SELECT variant, step_number, step_name AS step, reached[step_number + 1] AS users,
       users / nullif(reached[1], 0) AS share_of_arm,
       users / nullif(reached[step_number], 0) AS share_of_previous
FROM arms
