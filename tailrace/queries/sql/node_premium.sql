SELECT *
FROM (
    SELECT poc, avg(price) AS avg_price, avg(price - base) AS premium_vs_ota, count(*) AS periods
    FROM benchmark_pairs
    WHERE benchmark = 'OTA2201' AND trading_date >= DATE '2025-09-01'
    GROUP BY poc
)
LEFT JOIN grid_points USING (poc)
