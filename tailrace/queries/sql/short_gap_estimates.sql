SELECT
    poc,
    gap_start + to_minutes(30 * (step - 1)) AS interval_start_utc,
    (price_before * (missing_periods + 1 - step) + price_after * step) / (missing_periods + 1)
        AS estimated_price,
    missing_periods
FROM (
    SELECT *, unnest(range(1, missing_periods + 1)) AS step
    FROM price_gaps
    WHERE missing_periods <= 6
)
