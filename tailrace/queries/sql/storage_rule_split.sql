SELECT *, list_filter([
    CASE WHEN date IS NULL THEN 'date_present' END,
    CASE WHEN site_code IS NULL THEN 'site_known' END,
    CASE WHEN (storage_mm3 >= 0) IS NOT TRUE THEN 'storage_not_negative' END,
    CASE WHEN (lake_level_m > 0) IS NOT TRUE THEN 'level_positive' END
], lambda name: name IS NOT NULL) AS failed_rules
FROM typed_readings
WHERE (date IS NOT NULL AND site_code IS NOT NULL AND storage_mm3 >= 0 AND lake_level_m > 0) IS NOT TRUE
