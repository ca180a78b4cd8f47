SELECT
    measure,
    count(y) AS months,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (SELECT unnest(['ota2201_price', 'log_ben2201_price', 'north_south_spread']) AS measure)
LEFT JOIN (
    SELECT * FROM (
        SELECT
            storage_pct_of_mean AS x,
            ota2201_price,
            CASE WHEN ben2201_price > 0 THEN ln(ben2201_price) END AS log_ben2201_price,
            north_south_spread
        FROM price_vs_storage
        WHERE storage_pct_of_mean IS NOT NULL
    ) UNPIVOT (y FOR measure IN (ota2201_price, log_ben2201_price, north_south_spread))
) USING (measure)
GROUP BY measure
