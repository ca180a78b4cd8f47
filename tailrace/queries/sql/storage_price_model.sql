SELECT
    poc,
    count(*) AS months,
    regr_slope(ln(price), storage_pct_of_mean) AS slope,
    regr_intercept(ln(price), storage_pct_of_mean) AS intercept,
    CASE WHEN min(price) < max(price) THEN corr(ln(price), storage_pct_of_mean) END AS correlation,
    exp(intercept + slope * 70) AS price_at_70,
    exp(intercept + slope * 115) AS price_at_115
FROM monthly_node_prices
JOIN monthly_storage USING (month)
WHERE price > 0 AND storage_pct_of_mean IS NOT NULL
GROUP BY poc
HAVING months >= 3 AND min(storage_pct_of_mean) < max(storage_pct_of_mean)
