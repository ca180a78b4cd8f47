WITH largest AS (
    SELECT _ingested_at FROM price_rows GROUP BY ALL ORDER BY count(*) DESC, _ingested_at LIMIT 1
), withdrawn AS (
    FROM largest
    UNION ALL
    SELECT max(_ingested_at) FROM price_rows ANTI JOIN largest USING (_ingested_at)
)
SELECT v.* EXCLUDE (newest), interval_start_utc, interval_start_nz,
       CASE WHEN ingested_at = newest THEN 'kept' ELSE 'restored' END AS outcome
FROM (
    SELECT *, max(ingested_at) OVER (PARTITION BY trading_date, trading_period, poc) AS newest
    FROM valid_prices
) v
JOIN period_clock USING (trading_date, trading_period)
ANTI JOIN withdrawn ON ingested_at = _ingested_at
QUALIFY row_number() OVER (
    PARTITION BY trading_date, trading_period, poc
    ORDER BY ingested_at DESC, source_file DESC, price_nzd_mwh DESC
) = 1
