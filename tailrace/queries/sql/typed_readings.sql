SELECT
    nullif(regexp_extract(_source_file, '_([A-Z]{3})_Storage_', 1), '') AS site_code,
    try_cast(concat_ws('-', nullif(ymd.y, '0000'), coalesce(nullif(ymd.m, ''), '1'),
                       coalesce(nullif(ymd.d, ''), '1')) AS DATE) AS date,
    try_cast(lake_level_m AS DOUBLE) AS lake_level_m,
    try_cast(active_storage_mm3 AS DOUBLE) AS storage_mm3,
    try_cast(regexp_extract(qualitycode, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS quality_code,
    _source_file AS source_file
FROM (
    SELECT *, regexp_extract(date, '^\s*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?\s*$',
                             ['y', 'm', 'd']) AS ymd
    FROM lake_readings
)
