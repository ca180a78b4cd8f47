SELECT
    month,
    CASE grouping(island, zone, region)
        WHEN 0 THEN 'region' WHEN 1 THEN 'zone' WHEN 3 THEN 'island' ELSE 'market'
    END AS level,
    island,
    zone,
    region,
    count(DISTINCT poc) AS nodes,
    count(*) AS periods,
    avg(price_nzd_mwh) AS avg_price,
    max(price_nzd_mwh) AS max_price,
    count(*) FILTER (price_nzd_mwh > 500) AS spike_periods
FROM (SELECT *, date_trunc('month', trading_date)::DATE AS month FROM clean_prices)
LEFT JOIN grid_points USING (poc)
GROUP BY month, ROLLUP (island, zone, region)
