-- How early each hotel's months fill and how firm those bookings are, against last year.
WITH pace AS (
    SELECT hotel, date_trunc('month', arrival_date)::DATE AS month_start, days_ahead,
           count(*) FILTER (arrival_date - booked_on >= days_ahead) AS booked,
           booked / count(*) AS booked_share,
           avg(is_canceled::INT) FILTER (arrival_date - booked_on >= days_ahead)
               AS cancellation_rate
    FROM (SELECT *, unnest([0, 7, 14, 30, 60, 90, 180]) AS days_ahead FROM bookings)
    GROUP BY 1, 2, 3
)
SELECT pace.*, earlier.booked AS booked_last_year
FROM pace
LEFT JOIN pace earlier
  ON earlier.hotel = pace.hotel AND earlier.days_ahead = pace.days_ahead
 AND earlier.month_start + INTERVAL 1 YEAR = pace.month_start
