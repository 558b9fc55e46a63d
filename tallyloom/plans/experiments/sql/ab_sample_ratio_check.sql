-- Whether the arms' sizes fit the planned even split.
WITH arms AS (
    SELECT variant, count(user_id) AS users, sum(count(user_id)) OVER () / 2 AS expected_users
    FROM (VALUES ('control'), ('treatment')) planned (variant)
    LEFT JOIN (${ab_clean_assignments}) USING (variant)
    GROUP BY 1
), tested AS (
    SELECT *, sum((users - expected_users) ** 2 / nullif(expected_users, 0)) OVER () AS chi_square,
           sqrt(chi_square) AS z
    FROM arms
)
SELECT *, p_value < 0.05 AS mismatch
FROM (SELECT * EXCLUDE (z), (${normal_tail}) AS p_value FROM tested)
