SELECT
    site_code,
    date,
    avg(lake_level_m) AS lake_level_m,
    avg(storage_mm3) AS storage_mm3,
    max(quality_code) AS quality_code
FROM typed_readings r
WHERE site_code IS NOT NULL AND date IS NOT NULL AND r.storage_mm3 IS NOT NULL
GROUP BY site_code, date
