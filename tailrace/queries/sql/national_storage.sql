SELECT
    date,
    storage_mm3,
    avg(storage_mm3) OVER (PARTITION BY dayofyear(date)) AS mean_for_doy,
    round(100 * storage_mm3 / nullif(mean_for_doy, 0), 1) AS pct_of_mean
FROM (
    SELECT date, sum(storage_mm3) AS storage_mm3
    FROM lake_days
    GROUP BY date
    HAVING count(*) = (SELECT count(DISTINCT site_code) FROM lake_days)
)
