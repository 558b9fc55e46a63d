-- The cost of a new and of a retained user, per channel and campaign.
WITH activity AS (
    SELECT user_id, ts::DATE AS day FROM feed_actions
    UNION SELECT sender_id, ts::DATE FROM messages
), span AS (
    SELECT min(day) AS first_day, max(day) AS last_day FROM activity
), attributed AS (
    SELECT u.user_id, registered_at::DATE AS joined, joined + 13 <= last_day AS is_eligible,
           if(click_id IS NULL, u.channel, c.channel) AS channel, campaign_id
    FROM span, user_profiles AS u
    LEFT JOIN ad_clicks AS c
      ON c.user_id = u.user_id AND ts BETWEEN registered_at - INTERVAL 168 HOUR AND registered_at
    WHERE joined BETWEEN first_day AND last_day
    QUALIFY row_number() OVER (PARTITION BY u.user_id ORDER BY ts DESC, click_id DESC) = 1
), facts AS (
    SELECT *, EXISTS (
        FROM activity AS a WHERE a.user_id = u.user_id AND day - joined BETWEEN 7 AND 13
    ) AS came_back
    FROM attributed AS u
    UNION ALL BY NAME
    SELECT DISTINCT spend_id, channel, campaign_id, cost AS spent
    FROM span, ad_spend
    WHERE spend_date BETWEEN first_day AND last_day
), totals AS (
    SELECT channel, campaign_id, grouping(campaign_id) = 1 AS is_total,
           coalesce(sum(spent), 0) AS cost, count(user_id) AS users,
           count(*) FILTER (is_eligible) AS eligible_users,
           count(*) FILTER (is_eligible AND came_back) AS retained_users
    FROM facts
    GROUP BY GROUPING SETS ((channel, campaign_id), (channel))
)
SELECT *, cost / nullif(users, 0) AS cost_per_user,
       retained_users / nullif(eligible_users, 0) AS retention,
       cost_per_user / nullif(retention, 0) AS cost_per_retained_user
FROM totals
