SELECT
    site_code,
    date,
    storage_mm3,
    (storage_mm3 - earlier) / 28 AS daily_change_mm3,
    CASE WHEN daily_change_mm3 < -1e-9 THEN greatest(storage_mm3, 0) / -daily_change_mm3 END
        AS days_left
FROM (
    SELECT *, max(storage_mm3) OVER (
        PARTITION BY site_code ORDER BY date
        RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 28 DAY PRECEDING
    ) AS earlier
    FROM lake_days
)
