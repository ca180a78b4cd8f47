SELECT
    site_code,
    date,
    storage_mm3,
    avg(storage_mm3) OVER same_day AS normal_mm3,
    count(*) OVER same_day AS years,
    100 * storage_mm3 / nullif(normal_mm3, 0) AS pct_of_normal
FROM lake_days
WINDOW same_day AS (PARTITION BY site_code, month(date), day(date))
