-- How fast attention to posts fades after publication, by topic.
WITH counts AS (
    SELECT topic,
           CASE WHEN ts < published_at THEN 'before'
                WHEN ts < published_at + INTERVAL 1 HOUR THEN '0-1h'
                WHEN ts < published_at + INTERVAL 6 HOUR THEN '1-6h'
                WHEN ts < published_at + INTERVAL 1 DAY THEN '6-24h'
                WHEN ts < published_at + INTERVAL 3 DAY THEN '1-3d'
                WHEN ts < published_at + INTERVAL 7 DAY THEN '3-7d'
                ELSE '7d+' END AS age_band,
           count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
           count(DISTINCT post_id) AS posts
    FROM (SELECT DISTINCT * FROM feed_actions) JOIN posts USING (post_id)
    WHERE action IN ('view', 'like')
    GROUP BY 1, 2
)
SELECT *, likes / nullif(views, 0) AS likes_per_view,
       views / nullif(sum(views) OVER (PARTITION BY topic), 0) AS view_share
FROM counts
