SELECT
    trading_date,
    trading_period,
    poc,
    earlier.price_nzd_mwh AS price_then,
    earlier.ingested_at,
    today.price_nzd_mwh AS price_now,
    price_then <> price_now AS revised
FROM (
    SELECT * FROM valid_prices
    WHERE ingested_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY trading_date, trading_period, poc
        ORDER BY ingested_at DESC, source_file DESC, price_nzd_mwh DESC
    ) = 1
) earlier
JOIN clean_prices today USING (trading_date, trading_period, poc)
