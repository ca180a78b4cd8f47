SELECT *, NOT bool_and(passed) OVER () AS run_failed
FROM (
    SELECT 'silver_not_empty' AS check_name, count(*) AS observed, count(*) > 0 AS passed
    FROM clean_prices
    UNION ALL
    SELECT 'no_odd_period_days', count(*), count(*) = 0 FROM period_count_audit
)
