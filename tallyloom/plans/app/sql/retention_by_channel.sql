-- How long users from each acquisition channel keep using the app after registering.
WITH visits AS (
    SELECT user_id, ts::DATE AS day FROM feed_actions
    UNION
    SELECT sender_id, ts::DATE FROM messages
), eligible AS (
    SELECT *, joined_on + days_since AS day
    FROM (
        SELECT user_id, channel, registered_at::DATE AS joined_on,
               unnest(range(31))::INT AS days_since
        FROM user_profiles
    )
    WHERE joined_on >= (SELECT min(day) FROM visits)
      AND joined_on + days_since <= (SELECT max(day) FROM visits)
)
SELECT channel, date_trunc('week', joined_on)::DATE AS registration_week, days_since,
       count(*) AS eligible_users, count(visits.user_id) AS active_users,
       active_users / eligible_users AS retention
FROM eligible LEFT JOIN visits USING (user_id, day)
GROUP BY 1, 2, 3
