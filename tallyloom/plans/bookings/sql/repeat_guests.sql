-- How often guests cancel their first booking, and how often their later ones.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY guest_id ORDER BY booked_on, booking_id) AS number
    FROM bookings
    WHERE guest_id IS NOT NULL
)
SELECT if(number = 1, 'first', 'repeat') AS booking_kind, count(*) AS bookings,
       count(DISTINCT guest_id) AS guests, count(*) FILTER (is_canceled) AS cancellations,
       cancellations / count(*) AS cancellation_rate
FROM numbered
GROUP BY 1
