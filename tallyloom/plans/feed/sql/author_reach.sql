-- Each author's posts, views, likes and distinct readers.
SELECT author_id, count(DISTINCT post_id) AS posts, count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'like') AS likes,
       count(DISTINCT user_id) FILTER (action = 'view') AS viewers,
       likes / nullif(views, 0) AS likes_per_view
FROM posts LEFT JOIN (SELECT DISTINCT * FROM feed_actions) USING (post_id)
WHERE author_id IS NOT NULL
GROUP BY 1
