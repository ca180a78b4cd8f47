SELECT
    poc,
    trading_date,
    avg_price,
    count(*) OVER month_past AS window_days,
    avg(avg_price) OVER month_past AS rolling_mean,
    stddev_samp(avg_price) OVER month_past AS rolling_stddev
FROM daily_node_prices
WINDOW month_past AS (
    PARTITION BY poc ORDER BY trading_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW
)
