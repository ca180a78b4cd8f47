SELECT
    rule_name,
    count(failed_rules) AS failed_rows,
    count(DISTINCT poc) AS nodes,
    min(trading_date) AS first_day,
    max(trading_date) AS last_day,
    count(failed_rules) / (SELECT nullif(count(*), 0) FROM price_rows) AS failed_share
FROM (
    SELECT unnest(['date_present', 'period_in_range', 'poc_format', 'price_present',
                   'not_placeholder', 'price_plausible']) AS rule_name
)
LEFT JOIN quarantined_prices ON list_contains(failed_rules, rule_name)
GROUP BY rule_name
