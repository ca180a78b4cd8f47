SELECT
    poc,
    date_trunc('month', trading_date)::DATE AS month,
    count(*) AS periods,
    count(*) FILTER (h.price_nzd_mwh <> c.price_nzd_mwh) AS revised_periods,
    avg(h.price_nzd_mwh) AS first_avg_price,
    avg(c.price_nzd_mwh) AS current_avg_price,
    max(abs(c.price_nzd_mwh - h.price_nzd_mwh)) AS max_abs_change
FROM price_revision_history h
JOIN clean_prices c USING (trading_date, trading_period, poc)
WHERE version = 1
GROUP BY ALL
