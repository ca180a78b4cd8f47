SELECT trading_date, periods
FROM daily_node_prices
WHERE poc = 'OTA2201' AND trading_date >= DATE '1996-10-08' AND periods NOT IN (46, 48, 50)
