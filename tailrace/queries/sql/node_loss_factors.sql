SELECT
    poc,
    year(trading_date)::INTEGER AS year,
    count(*) AS periods,
    CASE WHEN min(base) < max(base) THEN regr_slope(price, base) END AS loss_factor,
    CASE WHEN min(base) < max(base) THEN regr_intercept(price, base) END AS intercept,
    CASE WHEN min(base) < max(base) AND min(price) < max(price)
         THEN corr(price, base) ** 2 END AS r_squared
FROM benchmark_pairs
WHERE benchmark = 'OTA2201' AND poc <> 'OTA2201'
GROUP BY ALL
