WITH RECURSIVE passes AS (
    SELECT *, TRUE AS shrank FROM yearly_price_lists
    UNION ALL
    SELECT poc, year, periods, kept, len(kept) < len(prices)
    FROM (
        SELECT *, list_filter(prices, lambda price: abs(price - mean) <= 3 * deviation + 1e-9) AS kept
        FROM (
            SELECT *, list_avg(prices) AS mean, list_stddev_pop(prices) AS deviation
            FROM passes
            WHERE shrank
        )
    )
)
SELECT
    poc,
    year,
    periods,
    len(prices) AS kept_periods,
    list_avg(prices) AS baseline_price,
    list_stddev_pop(prices) AS baseline_stddev
FROM passes
WHERE NOT shrank
