-- The typical length, price and lead time of a stay, per hotel and market segment.
SELECT hotel, segment, count(*) AS stays, avg(nights) AS mean_nights,
       median(nights) AS median_nights,
       avg(nightly_rate) AS mean_rate, median(nightly_rate::DOUBLE) AS median_rate,
       avg(arrival_date - booked_on) AS mean_lead_days,
       median(arrival_date - booked_on) AS median_lead_days
FROM bookings
WHERE NOT is_canceled
GROUP BY 1, 2
