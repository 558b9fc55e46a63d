-- Per table and day, the rows that go or are masked because an account has been erased.
WITH stored AS (
    SELECT 'feed_actions' AS table_name, ts::DATE AS row_date, user_id AS owner, NULL AS mentioned
    FROM feed_actions
    UNION ALL SELECT 'messages', ts::DATE, sender_id, receiver_id FROM messages
    UNION ALL SELECT 'posts', published_at::DATE, author_id, NULL FROM posts
), marked AS (
    SELECT table_name, row_date,
           if(owner IN (SELECT user_id FROM user_profiles), NULL, owner) AS erased_owner,
           if(mentioned IN (SELECT user_id FROM user_profiles), NULL, mentioned) AS erased_mentioned
    FROM stored
)
SELECT table_name, row_date, count(*) AS rows_before, count(erased_owner) AS rows_deleted,
       count(erased_mentioned) FILTER (erased_owner IS NULL) AS rows_masked,
       rows_before - rows_deleted AS rows_after,
       list_unique(list(erased_owner) || list(erased_mentioned))::BIGINT AS erased_users
FROM marked
GROUP BY 1, 2
