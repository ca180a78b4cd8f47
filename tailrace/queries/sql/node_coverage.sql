SELECT
    poc,
    CASE WHEN count(g.poc) = 0 THEN 'prices_only'
         WHEN count(c.poc) = 0 THEN 'grid_only'
         ELSE 'both' END AS status,
    min(region) AS region,
    min(trading_date) AS first_day,
    max(trading_date) AS last_day,
    count(DISTINCT trading_date) AS days,
    count(trading_date) AS periods
FROM clean_prices c
FULL JOIN grid_points g USING (poc)
GROUP BY 1
