SELECT
    poc,
    year(trading_date)::INTEGER AS year,
    (row_number() OVER (
        PARTITION BY poc, year(trading_date) ORDER BY price_nzd_mwh DESC, trading_date, trading_period
    ))::INTEGER AS price_rank,
    trading_date,
    trading_period,
    price_nzd_mwh,
    interval_start_nz
FROM clean_prices
QUALIFY price_rank <= 10
