SELECT n.poc, trading_date, n.price_nzd_mwh AS price, b.poc AS benchmark, b.price_nzd_mwh AS base
FROM clean_prices n
JOIN clean_prices b USING (trading_date, trading_period)
WHERE b.poc IN ('OTA2201', 'BEN2201')
