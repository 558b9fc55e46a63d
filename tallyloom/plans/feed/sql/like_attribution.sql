-- Each like with the view that led to it and the time between the two.
WITH events AS (SELECT DISTINCT * FROM feed_actions)
SELECT liked.event_id AS like_id, liked.user_id, liked.post_id, liked.ts AS liked_at,
       seen.event_id AS view_id, epoch_us(liked.ts) - epoch_us(seen.ts) AS delay_us
FROM events liked
LEFT JOIN events seen
  ON seen.action = 'view' AND seen.user_id = liked.user_id AND seen.post_id = liked.post_id
 AND seen.ts <= liked.ts
WHERE liked.action = 'like'
QUALIFY row_number() OVER (PARTITION BY like_id ORDER BY seen.ts DESC, seen.event_id DESC) = 1
