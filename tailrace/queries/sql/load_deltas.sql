SELECT
    _ingested_at AS ingested_at,
    count(DISTINCT _source_file) AS files,
    (sum(count(*)) OVER (ORDER BY _ingested_at) - count(*))::BIGINT AS rows_before,
    count(*) AS rows_added,
    (sum(count(*)) OVER (ORDER BY _ingested_at))::BIGINT AS rows_after
FROM price_rows
GROUP BY _ingested_at
