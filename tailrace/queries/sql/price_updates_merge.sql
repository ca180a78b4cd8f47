SELECT
    * EXCLUDE (is_update),
    CASE WHEN NOT is_update THEN 'kept'
         WHEN count(*) OVER (PARTITION BY trading_date, trading_period, poc) = 1 THEN 'inserted'
         ELSE 'updated' END AS outcome
FROM (
    SELECT *, FALSE AS is_update FROM clean_prices
    UNION ALL
    (WITH price_rows AS (FROM price_updates) SELECT *, TRUE FROM ({clean_prices}))
)
QUALIFY row_number() OVER (
    PARTITION BY trading_date, trading_period, poc ORDER BY ingested_at DESC, is_update
) = 1
