WITH due AS (
    SELECT date, unnest(lakes) AS site_code
    FROM (
        SELECT list(DISTINCT site_code) AS lakes,
               unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM lake_days
    )
)
SELECT
    date,
    count(storage_mm3) AS lakes_reported,
    list(site_code ORDER BY site_code) FILTER (storage_mm3 IS NULL) AS missing_lakes
FROM due
LEFT JOIN lake_days USING (date, site_code)
GROUP BY date
HAVING lakes_reported < count(*)
