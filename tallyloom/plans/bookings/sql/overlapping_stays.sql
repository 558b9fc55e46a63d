-- Pairs of one guest's stays that share a night, as possible double bookings.
WITH stays AS (
    SELECT *, arrival_date + nights AS departure FROM bookings WHERE NOT is_canceled AND nights >= 1
)
SELECT a.guest_id, a.booking_id AS booking_a, b.booking_id AS booking_b,
       greatest(a.arrival_date, b.arrival_date) AS first_shared_night,
       least(a.departure, b.departure) - first_shared_night AS shared_nights,
       a.hotel = b.hotel AS same_hotel
FROM stays a JOIN stays b ON a.guest_id = b.guest_id AND a.booking_id < b.booking_id
WHERE shared_nights > 0
