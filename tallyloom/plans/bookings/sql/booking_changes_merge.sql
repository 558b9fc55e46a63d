-- Merge out-of-order inserts, updates and deletes into the stored bookings.
WITH deciding AS (
    SELECT * FROM booking_changes
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT booking_id, guest_id, hotel, country, segment, booked_on, arrival_date, nights, nightly_rate,
       is_canceled, change_id AS last_change_id
FROM deciding
WHERE change_kind <> 'delete'
UNION ALL
SELECT booking_id, guest_id, hotel, country, segment, booked_on, arrival_date, nights, nightly_rate,
       is_canceled, NULL
FROM bookings ANTI JOIN deciding USING (booking_id)
