-- Cancellations and the value lost to them, per hotel and market segment.
SELECT hotel, segment, count(*) AS bookings, count(*) FILTER (is_canceled) AS cancellations,
       cancellations / count(*) AS cancellation_rate,
       coalesce(sum(nights * nightly_rate::DECIMAL(28, 2)) FILTER (is_canceled), 0)
           AS cancelled_value
FROM bookings
GROUP BY 1, 2
