SELECT
    poc,
    quarter,
    avg(price) AS base_price,
    avg(price) FILTER (is_peak) AS peak_price,
    avg(price) FILTER (NOT is_peak) AS off_peak_price,
    avg(greatest(price - 500, 0)) AS cap_payout,
    count(*) AS periods,
    count(*) * 1800 / (
        epoch(timezone('Pacific/Auckland', quarter + INTERVAL 3 MONTH))
        - epoch(timezone('Pacific/Auckland', quarter::TIMESTAMP))
    ) AS coverage
FROM (
    SELECT
        poc,
        price,
        timezone('Pacific/Auckland', to_timestamp(start)) AS on_the_wall,
        date_trunc('quarter', on_the_wall)::DATE AS quarter,
        isodow(on_the_wall) <= 5 AND hour(on_the_wall) BETWEEN 7 AND 21 AS is_peak
    FROM regular_prices
)
GROUP BY poc, quarter
