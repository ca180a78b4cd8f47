SELECT
    trading_date,
    trading_period,
    poc,
    count(*) AS rejected_rows,
    max(ingested_at) AS last_rejected_at,
    list_sort(list_distinct(flatten(list(failed_rules)))) AS rules
FROM quarantined_prices
ANTI JOIN clean_prices USING (trading_date, trading_period, poc)
WHERE NOT list_has_any(failed_rules, ['date_present', 'period_in_range', 'poc_format'])
GROUP BY trading_date, trading_period, poc
