-- Occupied room-nights, revenue and average daily rate per hotel and month.
WITH occupied AS (
    SELECT hotel, nightly_rate, arrival_date + unnest(range(nights))::INT AS night
    FROM bookings
    WHERE NOT is_canceled AND nights >= 1
)
SELECT hotel, date_trunc('month', night)::DATE AS month_start, count(*) AS room_nights,
       count(nightly_rate) AS priced_nights, coalesce(sum(nightly_rate), 0) AS revenue,
       avg(nightly_rate) AS average_daily_rate
FROM occupied
GROUP BY 1, 2
