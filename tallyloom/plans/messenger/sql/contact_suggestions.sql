-- For each user, the ten strangers with whom they share the most contacts.
WITH written AS (
    SELECT DISTINCT sender_id AS a, receiver_id AS b FROM messages WHERE a != b
), contacts AS (
    SELECT a, b, count(*) OVER (PARTITION BY a) AS size
    FROM (SELECT a, b FROM written INTERSECT SELECT b, a FROM written)
), candidates AS (
    SELECT x.a AS user_id, y.a AS suggested_id, count(*) AS common_contacts,
           count(*) / (x.size + y.size - count(*)) AS contact_overlap
    FROM contacts AS x JOIN contacts AS y ON x.b = y.b AND x.a != y.a
    WHERE NOT EXISTS (FROM written AS w WHERE w.a = x.a AND w.b = y.a)
      AND NOT EXISTS (FROM written AS w WHERE w.a = y.a AND w.b = x.a)
    GROUP BY x.a, y.a, x.size, y.size
)
SELECT user_id, row_number() OVER (
           PARTITION BY user_id ORDER BY common_contacts DESC, contact_overlap DESC, suggested_id
       )::INT AS list_rank,
       suggested_id, common_contacts, contact_overlap
FROM candidates
QUALIFY list_rank <= 10
