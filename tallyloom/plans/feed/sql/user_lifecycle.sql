-- Each week's new, retained, returning and lost feed users.
WITH users AS (
    SELECT list(DISTINCT date_trunc('week', ts)::DATE) AS weeks
    FROM feed_actions WHERE user_id IS NOT NULL GROUP BY user_id
), calendar AS (
    SELECT unnest(generate_series(min(list_min(weeks)), max(list_max(weeks)), INTERVAL 7 DAY))::DATE
               AS week_start
    FROM users
), states AS (
    SELECT week_start, list_contains(weeks, week_start) AS is_active,
           list_contains(weeks, week_start - 7) AS was_active,
           list_min(weeks) = week_start AS is_new
    FROM calendar JOIN users ON list_min(weeks) <= week_start
)
SELECT week_start, count(*) FILTER (is_new) AS new_users,
       count(*) FILTER (is_active AND was_active) AS retained_users,
       count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS returning_users,
       count(*) FILTER (was_active AND NOT is_active) AS lost_users
FROM states
GROUP BY 1
