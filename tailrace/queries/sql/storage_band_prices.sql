SELECT
    CASE WHEN storage_pct_of_mean < 70 THEN 'low'
         WHEN storage_pct_of_mean > 115 THEN 'high'
         ELSE 'normal' END AS band,
    count(*) AS months,
    avg(ota2201_price) AS avg_price,
    avg(storage_pct_of_mean) AS avg_storage_pct
FROM price_vs_storage
WHERE storage_pct_of_mean IS NOT NULL AND ota2201_price IS NOT NULL
GROUP BY 1
