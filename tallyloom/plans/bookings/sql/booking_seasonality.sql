-- The months of each year, ranked by the stays that they bring each hotel.
WITH months AS (
    SELECT hotel, year(arrival_date)::INT AS arrival_year,
           month(arrival_date)::INT AS arrival_month,
           count(*) AS stays
    FROM bookings
    WHERE NOT is_canceled
    GROUP BY 1, 2, 3
)
SELECT *,
       (row_number() OVER (PARTITION BY hotel, arrival_year ORDER BY stays DESC,
           arrival_month))::INT AS month_rank,
       stays / sum(stays) OVER (PARTITION BY hotel, arrival_year) AS year_share
FROM months
