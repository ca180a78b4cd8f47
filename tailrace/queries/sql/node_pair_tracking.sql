WITH located AS (
    SELECT poc, region, trading_date, trading_period, price_nzd_mwh AS price
    FROM recent_prices
    JOIN grid_points USING (poc)
)
SELECT
    a.poc AS poc_a,
    b.poc AS poc_b,
    region,
    count(*) AS periods,
    avg(a.price - b.price) AS mean_diff,
    avg(abs(a.price - b.price)) AS mean_abs_diff,
    CASE WHEN min(a.price) < max(a.price) AND min(b.price) < max(b.price)
         THEN corr(a.price, b.price) END AS correlation
FROM located a
JOIN located b USING (region, trading_date, trading_period)
WHERE a.poc < b.poc
GROUP BY ALL
