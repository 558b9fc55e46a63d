-- Each day's feed users as a share of the users of the trailing week.
WITH visits AS (
    SELECT DISTINCT user_id, ts::DATE AS day FROM feed_actions WHERE user_id IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(day) + 6, max(day), INTERVAL 1 DAY))::DATE AS activity_date
    FROM visits
)
SELECT activity_date, count(*) FILTER (day = activity_date) AS daily_users,
       count(DISTINCT user_id) AS weekly_users,
       daily_users / nullif(weekly_users, 0) AS stickiness
FROM calendar LEFT JOIN visits ON day BETWEEN activity_date - 6 AND activity_date
GROUP BY 1
