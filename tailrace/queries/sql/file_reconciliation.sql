SELECT
    source_file,
    count(*) FILTER (layer = 'raw') AS raw_rows,
    count(*) FILTER (layer = 'quarantine') AS quarantined_rows,
    count(*) FILTER (layer = 'clean') AS current_rows,
    count(*) FILTER (layer = 'valid') - current_rows AS superseded_rows
FROM (
    SELECT 'raw' AS layer, source_file FROM typed_prices
    UNION ALL SELECT 'quarantine', source_file FROM quarantined_prices
    UNION ALL SELECT 'valid', source_file FROM valid_prices
    UNION ALL SELECT 'clean', source_file FROM clean_prices
)
GROUP BY source_file
