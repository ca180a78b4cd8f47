SELECT * EXCLUDE (flag)
FROM (
    SELECT
        trim(poc_code, ' ') AS poc,
        try_cast(regexp_extract(current_flag, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS flag,
        island,
        zone,
        network_reporting_region AS region,
        description,
        try_cast(nztm_easting AS DOUBLE) AS nztm_easting,
        try_cast(nztm_northing AS DOUBLE) AS nztm_northing
    FROM supply_points
    WHERE poc_code IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY poc
    ORDER BY flag DESC NULLS LAST, nztm_easting IS NULL, region NULLS FIRST, island NULLS LAST,
             zone NULLS LAST, description NULLS LAST, nztm_easting NULLS LAST, nztm_northing NULLS LAST
) = 1
