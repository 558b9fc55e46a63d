-- How often families, singles, couples and groups cancel, under each kind of deposit.
SELECT CASE WHEN children > 0 THEN 'family' WHEN adults = 1 THEN 'single'
            WHEN adults = 2 THEN 'couple' WHEN adults > 2 THEN 'group' ELSE 'unknown' END AS party,
       deposit, count(*) AS bookings, count(*) FILTER (is_canceled) AS cancellations,
       cancellations / count(*) AS cancellation_rate,
       coalesce(sum(nights * nightly_rate::DECIMAL(28, 2)) FILTER (is_canceled), 0)
           AS cancelled_value
FROM bookings
GROUP BY 1, 2
