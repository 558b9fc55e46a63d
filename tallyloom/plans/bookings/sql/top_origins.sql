-- The countries that bring each hotel the most stays, with their shares.
SELECT hotel,
       (row_number() OVER (PARTITION BY hotel ORDER BY count(*) DESC, country NULLS LAST))::INT
           AS origin_rank,
       country, count(*) AS stays, count(*) / sum(count(*)) OVER (PARTITION BY hotel) AS stay_share
FROM bookings
WHERE NOT is_canceled
GROUP BY hotel, country
QUALIFY origin_rank <= 5
