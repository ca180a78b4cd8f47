SELECT
    poc,
    year(trading_date)::INTEGER AS year,
    count(*) AS periods,
    list(price_nzd_mwh ORDER BY price_nzd_mwh) AS prices
FROM clean_prices
GROUP BY ALL
