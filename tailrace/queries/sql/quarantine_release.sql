WITH rejudged AS (
    SELECT * REPLACE (list_filter(failed_rules, lambda name:
               name <> 'price_plausible' OR price_nzd_mwh NOT BETWEEN -50000 AND 80000
           ) AS failed_rules),
           len(failed_rules) = 0 AS was_valid
    FROM judged_prices
)
SELECT r.* EXCLUDE (failed_rules, was_valid), interval_start_utc, interval_start_nz, failed_rules,
       CASE WHEN was_valid THEN 'kept'
            WHEN bool_or(was_valid) OVER one_key THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM rejudged r
JOIN period_clock USING (trading_date, trading_period)
WHERE len(failed_rules) = 0
WINDOW one_key AS (PARTITION BY trading_date, trading_period, poc)
QUALIFY row_number() OVER (
    one_key ORDER BY ingested_at DESC, source_file DESC, price_nzd_mwh DESC
) = 1
UNION ALL
SELECT * EXCLUDE (failed_rules, was_valid), NULL, NULL, failed_rules, 'quarantined'
FROM rejudged
WHERE len(failed_rules) > 0
