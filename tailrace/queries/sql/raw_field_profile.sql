WITH texts AS (
    SELECT field, raw_text, count(*) AS occurrences,
           min(_ingested_at) AS first_loaded_at, max(_ingested_at) AS last_loaded_at
    FROM price_rows UNPIVOT INCLUDE NULLS (
        raw_text FOR field IN (tradingdate, tradingperiod, pointofconnection, dollarspermegawatthour)
    )
    GROUP BY ALL
), as_every_field AS (
    WITH price_rows AS (
        SELECT DISTINCT raw_text AS tradingdate, raw_text AS tradingperiod,
               raw_text AS pointofconnection, raw_text AS dollarspermegawatthour,
               raw_text AS _source_file, NULL AS _ingested_at
        FROM texts
    )
    SELECT * FROM ({judged_prices})
), kinds AS (
    SELECT texts.*, CASE
        WHEN coalesce(trim(raw_text, ' '), '') = '' THEN 'missing'
        WHEN field = 'tradingdate' AND trading_date IS NULL
          OR field = 'tradingperiod' AND trading_period IS NULL
          OR field = 'dollarspermegawatthour' AND price_nzd_mwh IS NULL THEN 'unreadable'
        WHEN field = 'tradingperiod' AND 'period_in_range' IN failed_rules
          OR field = 'pointofconnection' AND 'poc_format' IN failed_rules
          OR field = 'dollarspermegawatthour'
             AND list_has_any(failed_rules, ['not_placeholder', 'price_plausible']) THEN 'rejected'
        ELSE 'valid' END AS kind
    FROM texts JOIN as_every_field ON raw_text IS NOT DISTINCT FROM source_file
)
SELECT field, kind,
       (row_number() OVER (one_kind ORDER BY occurrences DESC, raw_text NULLS FIRST))::INTEGER
           AS text_rank,
       raw_text, occurrences, first_loaded_at, last_loaded_at,
       (sum(occurrences) OVER one_kind)::BIGINT AS kind_rows,
       count(*) OVER one_kind AS kind_texts
FROM kinds
WINDOW one_kind AS (PARTITION BY field, kind)
QUALIFY text_rank <= 10
