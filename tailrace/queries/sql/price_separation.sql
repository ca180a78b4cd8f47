SELECT
    trading_date,
    trading_period,
    count(*) AS nodes,
    min(price_nzd_mwh) AS min_price,
    max(price_nzd_mwh) AS max_price,
    first(poc ORDER BY price_nzd_mwh, poc) AS cheapest_poc,
    first(poc ORDER BY price_nzd_mwh DESC, poc) AS dearest_poc,
    max_price - min_price AS separation,
    count(*) FILTER (price_nzd_mwh > 500) AS spiking_nodes
FROM clean_prices
GROUP BY trading_date, trading_period
