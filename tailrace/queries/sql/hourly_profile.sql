SELECT season, hour(interval_start_nz)::INTEGER AS hour, avg(price_nzd_mwh) AS avg_price
FROM recent_prices
WHERE poc = 'OTA2201'
GROUP BY ALL
