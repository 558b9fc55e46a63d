-- Rows that point to a user, post or order that doesn't exist.
WITH uses AS (
    SELECT 'feed_actions.user_id' AS link, user_id AS id,
           user_id IN (SELECT user_id FROM user_profiles) AS found FROM feed_actions
    UNION ALL SELECT 'messages.sender_id', sender_id,
           sender_id IN (SELECT user_id FROM user_profiles) FROM messages
    UNION ALL SELECT 'messages.receiver_id', receiver_id,
           receiver_id IN (SELECT user_id FROM user_profiles) FROM messages
    UNION ALL SELECT 'assignments.user_id', user_id,
           user_id IN (SELECT user_id FROM user_profiles) FROM assignments
    UNION ALL SELECT 'feed_actions.post_id', post_id,
           post_id IN (SELECT post_id FROM posts) FROM feed_actions
    UNION ALL SELECT 'purchase_items.order_id', order_id,
           order_id IN (SELECT order_id FROM purchases) FROM purchase_items
), links (link) AS (
    VALUES ('feed_actions.user_id'), ('messages.sender_id'), ('messages.receiver_id'),
           ('assignments.user_id'), ('feed_actions.post_id'), ('purchase_items.order_id')
)
SELECT links.link, count(uses.link) AS row_count, count(uses.link) - count(id) AS null_rows,
       count(id) FILTER (NOT found) AS orphan_rows,
       count(DISTINCT id) FILTER (NOT found) AS orphan_ids
FROM links LEFT JOIN uses ON links.link = uses.link
GROUP BY 1
