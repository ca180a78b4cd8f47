WITH loads AS (
    SELECT * FROM valid_prices
    QUALIFY row_number() OVER (
        PARTITION BY trading_date, trading_period, poc, ingested_at
        ORDER BY source_file DESC, price_nzd_mwh DESC
    ) = 1
), changes AS (
    SELECT * FROM loads
    QUALIFY price_nzd_mwh IS DISTINCT FROM lag(price_nzd_mwh) OVER (
        PARTITION BY trading_date, trading_period, poc ORDER BY ingested_at
    )
)
SELECT
    trading_date,
    trading_period,
    poc,
    (row_number() OVER in_time)::INTEGER AS version,
    price_nzd_mwh,
    ingested_at AS valid_from,
    lead(ingested_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY trading_date, trading_period, poc ORDER BY ingested_at)
