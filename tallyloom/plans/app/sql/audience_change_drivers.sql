-- The country and operating system slices behind each day's change on the week before.
WITH daily AS (
    SELECT activity_date, coalesce(country, 'unknown') AS country, coalesce(os, 'unknown') AS os,
           count(*) AS people
    FROM (${app_daily_refresh}) LEFT JOIN user_profiles USING (user_id)
    GROUP BY 1, 2, 3
), changes AS (
    SELECT activity_date, country, os, coalesce(daily.people, 0) AS users,
           coalesce(earlier.people, 0) AS users_week_ago, users - users_week_ago AS user_change,
           (sum(user_change) OVER (PARTITION BY activity_date))::BIGINT AS total_change
    FROM daily
    FULL JOIN (SELECT * REPLACE (activity_date + 7 AS activity_date) FROM daily) earlier
        USING (activity_date, country, os)
    WHERE activity_date BETWEEN (SELECT min(activity_date) + 7 FROM daily)
                            AND (SELECT max(activity_date) FROM daily)
)
SELECT activity_date,
       (row_number() OVER by_size)::INT AS driver_rank,
       * EXCLUDE (activity_date)
FROM changes
WHERE user_change <> 0
WINDOW by_size AS (PARTITION BY activity_date ORDER BY abs(user_change) DESC, country, os)
QUALIFY driver_rank <= 3
