-- Every version of every booking, with the time for which it was valid.
WITH states AS (
    SELECT booking_id, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id,
           false AS is_deleted,
           arrival_date, nights, nightly_rate, is_canceled
    FROM bookings
    UNION
    SELECT booking_id, changed_at, change_id, change_kind = 'delete',
           arrival_date, nights, nightly_rate, is_canceled
    FROM booking_changes
), different AS (
    SELECT *, if(is_deleted, 'deleted', (arrival_date, nights, nightly_rate, is_canceled)::VARCHAR)
               AS terms
    FROM states
    QUALIFY terms IS DISTINCT FROM
        lag(terms) OVER (PARTITION BY booking_id ORDER BY changed_at NULLS FIRST, change_id)
), closed AS (
    SELECT *, lead(changed_at)
               OVER (PARTITION BY booking_id ORDER BY changed_at NULLS FIRST, change_id) AS valid_to
    FROM different
)
SELECT booking_id,
       (row_number() OVER (PARTITION BY booking_id ORDER BY changed_at NULLS FIRST, change_id))::INT
           AS version_number,
       arrival_date, nights, nightly_rate, is_canceled, changed_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM closed
WHERE NOT is_deleted
