SELECT poc, epoch(c.interval_start_utc)::BIGINT AS start, price_nzd_mwh AS price
FROM clean_prices c
JOIN period_clock USING (trading_date, trading_period)
WHERE trading_period <= periods_in_day
