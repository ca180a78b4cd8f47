SELECT
    date_trunc('month', trading_date)::DATE AS month,
    avg(avg_price) FILTER (poc = 'OTA2201') AS ota2201_price,
    (sum(spike_periods) FILTER (poc = 'OTA2201'))::BIGINT AS ota2201_spikes,
    avg(avg_price) FILTER (poc = 'BEN2201') AS ben2201_price,
    (sum(spike_periods) FILTER (poc = 'BEN2201'))::BIGINT AS ben2201_spikes,
    ota2201_price - ben2201_price AS north_south_spread
FROM daily_benchmark_prices
GROUP BY 1
