-- Which step visitors take after each step of the website, and where they leave.
WITH followed AS (
    SELECT step, lead(step) OVER visit AS then_step,
           (epoch_us(lead(ts) OVER visit) - epoch_us(ts)) / 1e6 AS pause
    FROM (SELECT DISTINCT * FROM site_events)
    WHERE user_id IS NOT NULL AND step IN ('view', 'click', 'signup', 'purchase')
    WINDOW visit AS (PARTITION BY user_id ORDER BY ts, event_id)
)
SELECT step, if(pause <= 1800, then_step, 'exit') AS next_step, count(*) AS events,
       avg(pause) FILTER (pause <= 1800) AS mean_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY step) AS share
FROM followed
GROUP BY 1, 2
