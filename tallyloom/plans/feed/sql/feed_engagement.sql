-- Daily views, likes, readers, posts seen and likes per view.
SELECT ts::DATE AS activity_date,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       count(DISTINCT user_id) AS users, count(DISTINCT post_id) AS posts,
       likes / nullif(views, 0) AS likes_per_view
FROM (SELECT DISTINCT * FROM feed_actions)
GROUP BY 1
