-- The mean, deviation, extremes and exact quartiles of each hotel's nightly rates.
SELECT hotel, count(nightly_rate) AS rate_count, avg(nightly_rate) AS mean_rate,
       stddev_samp(nightly_rate) AS stddev_rate, min(nightly_rate) AS min_rate,
       quantile_cont(nightly_rate::DOUBLE, 0.25) AS q1,
       quantile_cont(nightly_rate::DOUBLE, 0.5) AS q2,
       quantile_cont(nightly_rate::DOUBLE, 0.75) AS q3, max(nightly_rate) AS max_rate
FROM bookings
GROUP BY 1
