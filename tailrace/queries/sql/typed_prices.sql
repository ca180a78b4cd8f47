SELECT
    try_cast(concat_ws('-', nullif(ymd.y, '0000'), coalesce(nullif(ymd.m, ''), '1'),
                       coalesce(nullif(ymd.d, ''), '1')) AS DATE) AS trading_date,
    try_cast(regexp_extract(tradingperiod, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS trading_period,
    trim(pointofconnection, ' ') AS poc,
    try_cast(dollarspermegawatthour AS DOUBLE) AS price_nzd_mwh,
    _source_file AS source_file,
    _ingested_at AS ingested_at
FROM (
    SELECT *, regexp_extract(tradingdate, '^\s*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?\s*$',
                             ['y', 'm', 'd']) AS ymd
    FROM price_rows
)
