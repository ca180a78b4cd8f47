SELECT
    year(month)::INTEGER AS year,
    count(*) AS months,
    avg(north_south_spread) AS avg_spread,
    avg(storage_pct_of_mean) AS avg_storage_pct,
    avg_spread < 0 AS reversed
FROM price_vs_storage
WHERE north_south_spread IS NOT NULL
GROUP BY 1
