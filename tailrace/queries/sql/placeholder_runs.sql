SELECT
    poc,
    min(trading_date) AS first_day,
    max(trading_date) AS last_day,
    count(DISTINCT trading_date)::INTEGER AS days,
    count(*) AS placeholder_rows
FROM (
    SELECT *, trading_date - (dense_rank() OVER (PARTITION BY poc ORDER BY trading_date))::INTEGER AS run
    FROM typed_prices
    WHERE abs(price_nzd_mwh) = 100000 AND trading_date IS NOT NULL AND poc IS NOT NULL
)
GROUP BY poc, run
