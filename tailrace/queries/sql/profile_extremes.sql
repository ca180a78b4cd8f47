SELECT
    season,
    first(slot ORDER BY price DESC, slot) AS peak_time,
    max(price) AS peak_price,
    first(slot ORDER BY price, slot) AS trough_time,
    min(price) AS trough_price
FROM (
    SELECT season, strftime(interval_start_nz, '%H:%M') AS slot, avg(price_nzd_mwh) AS price
    FROM recent_prices
    WHERE poc = 'OTA2201'
    GROUP BY ALL
)
GROUP BY season
