SELECT
    count(*) FILTER (layer = 'bronze') AS bronze_rows,
    count(*) FILTER (layer = 'silver') AS silver_rows,
    count(*) FILTER (layer = 'quarantine') AS quarantined_rows,
    min(trading_date) AS first_day,
    max(trading_date) AS last_day,
    count(DISTINCT poc) AS nodes,
    count(*) FILTER (layer = 'odd day') AS days_with_odd_period_counts
FROM (
    SELECT 'silver' AS layer, trading_date, poc FROM clean_prices
    UNION ALL SELECT 'bronze', NULL, NULL FROM price_rows
    UNION ALL SELECT 'quarantine', NULL, NULL FROM quarantined_prices
    UNION ALL SELECT 'odd day', NULL, NULL FROM period_count_audit
)
