SELECT
    trading_date,
    trading_period,
    to_timestamp(epoch(timezone('Pacific/Auckland', trading_date::TIMESTAMP))
                 + (trading_period - 1) * 1800) AS interval_start_utc,
    timezone('Pacific/Auckland', interval_start_utc) AS interval_start_nz,
    ((epoch(timezone('Pacific/Auckland', (trading_date + 1)::TIMESTAMP))
      - epoch(timezone('Pacific/Auckland', trading_date::TIMESTAMP))) / 1800)::INTEGER AS periods_in_day
FROM (SELECT DISTINCT trading_date, trading_period FROM typed_prices)
WHERE trading_date IS NOT NULL AND trading_period BETWEEN 1 AND 50
