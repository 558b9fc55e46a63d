-- Each hotel's monthly occupancy, revenue per available room and overbooked dates.
WITH rooms AS (
    SELECT hotel, room_type, open_from + night::INT AS stay_date,
           rooms AS offered, 0 AS occupied, NULL AS rate
    FROM hotels, unnest(range(open_until - open_from)) AS nights(night)
    WHERE rooms > 0
    UNION ALL
    SELECT hotel, room_reserved, arrival_date + night::INT, 0, 1, nightly_rate
    FROM bookings, unnest(range(nights)) AS stayed(night)
    WHERE NOT is_canceled
), by_type AS (
    SELECT hotel, room_type, stay_date,
           sum(offered) AS offered, sum(occupied) AS occupied, sum(rate) AS earned
    FROM rooms GROUP BY ALL
), by_date AS (
    SELECT hotel, stay_date, bool_or(room_type IS NOT NULL AND occupied > offered) AS type_overbooked,
           sum(offered) AS offered, sum(occupied) AS occupied, sum(earned) AS earned
    FROM by_type GROUP BY 1, 2
)
SELECT hotel, date_trunc('month', stay_date)::DATE AS month_start,
       sum(offered)::BIGINT AS available_nights, sum(occupied)::BIGINT AS occupied_nights,
       coalesce(sum(earned), 0) AS revenue,
       occupied_nights / nullif(available_nights, 0) AS occupancy_rate,
       revenue / nullif(available_nights, 0) AS revenue_per_available_room,
       count(*) FILTER (occupied > offered) AS overbooked_dates,
       sum(greatest(occupied - offered, 0))::BIGINT AS excess_nights,
       count(*) FILTER (type_overbooked) AS type_overbooked_dates
FROM by_date
GROUP BY 1, 2
