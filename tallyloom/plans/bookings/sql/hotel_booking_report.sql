-- Cancellations, revenue, lead time, main origin and peak month per hotel and year.
WITH marked AS (
    SELECT *, year(arrival_date)::INT AS arrival_year,
           coalesce(nights >= 1 AND nightly_rate >= 0 AND booked_on <= arrival_date, false)
               AS is_valid,
           is_valid AND NOT is_canceled AS is_stay
    FROM bookings
), totals AS (
    SELECT hotel, arrival_year, count(*) FILTER (NOT is_valid) AS rejected,
           count(*) FILTER (is_valid) AS bookings,
           count(*) FILTER (is_valid AND is_canceled) AS cancellations,
           avg(is_canceled::INT) FILTER (is_valid) AS cancellation_rate,
           coalesce(sum(nights) FILTER (is_stay), 0)::BIGINT AS room_nights,
           coalesce(sum(nights * nightly_rate::DECIMAL(28, 2)) FILTER (is_stay), 0) AS revenue,
           revenue::DOUBLE / nullif(room_nights, 0) AS average_daily_rate,
           avg(arrival_date - booked_on) FILTER (is_stay) AS mean_lead_days
    FROM marked
    GROUP BY 1, 2
), countries AS (
    SELECT hotel, arrival_year, country AS top_country
    FROM marked
    WHERE is_stay AND country IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY hotel, arrival_year ORDER BY count(*) DESC, country) = 1
), months AS (
    SELECT hotel, arrival_year, month(arrival_date)::INT AS peak_month
    FROM marked
    WHERE is_stay
    GROUP BY 1, 2, 3
    QUALIFY row_number()
        OVER (PARTITION BY hotel, arrival_year ORDER BY count(*) DESC, peak_month) = 1
)
SELECT *
FROM totals LEFT JOIN countries USING (hotel, arrival_year)
LEFT JOIN months USING (hotel, arrival_year)
