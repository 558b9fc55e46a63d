-- Weekly retention of feed users, by the week in which they were first seen.
WITH visits AS (
    SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM (SELECT DISTINCT user_id, date_trunc('week', ts)::DATE AS week FROM feed_actions)
    WHERE user_id IS NOT NULL
), grid AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size,
           unnest(generate_series(cohort_week, (SELECT max(week) FROM visits),
               INTERVAL 7 DAY))::DATE AS week
    FROM visits
    GROUP BY 1
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(user_id) AS active_users, active_users / cohort_size AS retention
FROM grid LEFT JOIN visits USING (cohort_week, week)
GROUP BY 1, 2, 3
