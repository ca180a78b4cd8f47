SELECT *, list_filter([
    CASE WHEN trading_date IS NULL THEN 'date_present' END,
    CASE WHEN (trading_period BETWEEN 1 AND 50) IS NOT TRUE THEN 'period_in_range' END,
    CASE WHEN regexp_full_match(poc, '[A-Z]{3}[0-9]{4}') IS NOT TRUE THEN 'poc_format' END,
    CASE WHEN price_nzd_mwh IS NULL THEN 'price_present'
         WHEN price_nzd_mwh IN (100000, -100000) THEN 'not_placeholder'
         WHEN price_nzd_mwh NOT BETWEEN -10000 AND 50000 THEN 'price_plausible' END
], lambda name: name IS NOT NULL) AS failed_rules
FROM typed_prices
