SELECT v.*, interval_start_utc, interval_start_nz
FROM valid_prices v
JOIN period_clock USING (trading_date, trading_period)
QUALIFY row_number() OVER (
    PARTITION BY trading_date, trading_period, poc
    ORDER BY ingested_at DESC, source_file DESC, price_nzd_mwh DESC
) = 1
