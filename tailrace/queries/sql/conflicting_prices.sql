SELECT
    trading_date,
    trading_period,
    poc,
    ingested_at,
    count(*) AS deliveries,
    count(DISTINCT source_file) AS files,
    min(price_nzd_mwh) AS min_price,
    max(price_nzd_mwh) AS max_price,
    ingested_at = max(ingested_at) OVER (PARTITION BY trading_date, trading_period, poc) AS is_latest_load
FROM valid_prices
GROUP BY trading_date, trading_period, poc, ingested_at
QUALIFY min_price < max_price
