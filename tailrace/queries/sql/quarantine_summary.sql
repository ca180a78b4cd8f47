SELECT failed_rules, count(*) AS row_count, min(trading_date) AS first_day, max(trading_date) AS last_day
FROM quarantined_prices
GROUP BY failed_rules
