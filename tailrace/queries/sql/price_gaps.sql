SELECT
    poc,
    to_timestamp(previous + 1800) AS gap_start,
    to_timestamp(start) AS gap_end,
    (start - previous) // 1800 - 1 AS missing_periods,
    price_before,
    price AS price_after
FROM (
    SELECT *, lag(start) OVER in_time AS previous, lag(price) OVER in_time AS price_before
    FROM regular_prices
    WINDOW in_time AS (PARTITION BY poc ORDER BY start)
)
WHERE start - previous > 1800
