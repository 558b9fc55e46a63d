-- Daily, weekly and monthly active users of the feed, the messenger and the whole app.
WITH visits AS (
    SELECT unnest(['feed', 'app']) AS service, user_id, ts
    FROM feed_actions WHERE user_id IS NOT NULL
    UNION ALL
    SELECT unnest(['messenger', 'app']), sender_id, ts FROM messages
)
SELECT service, grain, date_trunc(grain, ts)::DATE AS period_start, count(DISTINCT user_id) AS users
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM visits)
GROUP BY 1, 2, 3
