SELECT d.*, description AS lake, plantgroup AS scheme, island
FROM lake_days d
LEFT JOIN (
    SELECT * FROM lake_index
    QUALIFY row_number() OVER (
        PARTITION BY sitecode
        ORDER BY description NULLS LAST, plantgroup NULLS LAST, island NULLS LAST
    ) = 1
) ON sitecode = site_code
