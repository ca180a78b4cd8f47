SELECT
    * EXCLUDE (min_price, peak_period),
    CASE poc WHEN 'OTA2201' THEN 'Otahuhu (Auckland)' ELSE 'Benmore (South Island)' END AS node
FROM daily_node_prices
WHERE poc IN ('OTA2201', 'BEN2201')
