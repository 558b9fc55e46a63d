-- Feed metrics per quarter hour, without repeats and with badly timed rows set aside.
SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS window_start,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       count(DISTINCT user_id) AS users, likes / nullif(views, 0) AS likes_per_view
FROM (SELECT DISTINCT * FROM feed_actions)
WHERE ts BETWEEN received_at - INTERVAL 1 HOUR AND received_at + INTERVAL 1 HOUR
GROUP BY 1
