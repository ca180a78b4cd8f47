SELECT late.*, next_day.price_nzd_mwh AS next_day_price
FROM (
    SELECT trading_date, trading_period, poc, price_nzd_mwh, c.interval_start_utc, periods_in_day,
           trading_period - periods_in_day AS next_day_period
    FROM clean_prices c
    JOIN period_clock USING (trading_date, trading_period)
    WHERE trading_period > periods_in_day
) late
LEFT JOIN clean_prices next_day
    ON next_day.poc = late.poc
    AND next_day.trading_date = late.trading_date + 1
    AND next_day.trading_period = late.next_day_period
