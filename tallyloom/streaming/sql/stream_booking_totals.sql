-- Each hotel's bookings, cancellations and expected revenue per month, as changes arrive.
SELECT hotel, date_trunc('month', arrival_date)::DATE AS month_start, count(*) AS bookings,
       count(*) FILTER (is_canceled) AS cancellations,
       coalesce(sum(nights) FILTER (is_canceled IS NOT true), 0)::BIGINT AS nights_sold,
       coalesce(sum(nights * nightly_rate::DECIMAL(28, 2)) FILTER (is_canceled IS NOT true), 0)
           AS expected_revenue
FROM (${booking_changes_merge})
GROUP BY 1, 2
