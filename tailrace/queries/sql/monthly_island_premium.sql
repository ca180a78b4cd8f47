SELECT
    poc,
    date_trunc('month', trading_date)::DATE AS month,
    benchmark,
    count(*) AS periods,
    avg(price) AS avg_price,
    avg(price - base) AS premium
FROM benchmark_pairs
JOIN grid_points USING (poc)
WHERE benchmark = CASE island WHEN 'NI' THEN 'OTA2201' WHEN 'SI' THEN 'BEN2201' END
GROUP BY ALL
