-- The most viewed posts, with their likes, reach and topic.
WITH counts AS (
    SELECT post_id, count(*) FILTER (action = 'view') AS views,
           count(*) FILTER (action = 'like') AS likes,
           count(DISTINCT user_id) FILTER (action = 'view') AS viewers
    FROM (SELECT DISTINCT * FROM feed_actions WHERE post_id IS NOT NULL)
    GROUP BY 1
)
SELECT post_id, (row_number() OVER (ORDER BY views DESC, post_id))::INT AS view_rank, topic,
       views, likes, viewers, likes / views AS likes_per_view
FROM counts LEFT JOIN posts USING (post_id)
WHERE views > 0
QUALIFY view_rank <= 100
