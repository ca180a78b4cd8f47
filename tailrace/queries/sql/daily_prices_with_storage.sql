SELECT
    poc,
    trading_date,
    avg_price,
    date AS storage_date,
    storage_mm3,
    pct_of_mean,
    (trading_date - date)::INTEGER AS age_days
FROM daily_node_prices
ASOF LEFT JOIN national_storage ON trading_date >= date
