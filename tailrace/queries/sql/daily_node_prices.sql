SELECT
    trading_date,
    poc,
    avg(price_nzd_mwh) AS avg_price,
    max(price_nzd_mwh) AS max_price,
    list(price_nzd_mwh ORDER BY price_nzd_mwh)[ceil(0.95 * count(*))::INTEGER] AS p95_price,
    count(*) FILTER (price_nzd_mwh > 500) AS spike_periods,
    count(*) AS periods,
    min(price_nzd_mwh) AS min_price,
    first(trading_period ORDER BY price_nzd_mwh DESC, trading_period) AS peak_period
FROM clean_prices
GROUP BY trading_date, poc
