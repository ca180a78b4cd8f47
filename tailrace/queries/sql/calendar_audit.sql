WITH lifetimes AS (
    SELECT poc, unnest(generate_series(min(trading_date), max(trading_date), INTERVAL 1 DAY)) AS midnight
    FROM clean_prices
    GROUP BY poc
), calendar AS (
    SELECT
        poc,
        midnight::DATE AS trading_date,
        ((epoch(timezone('Pacific/Auckland', midnight + INTERVAL 1 DAY))
          - epoch(timezone('Pacific/Auckland', midnight))) / 1800)::INTEGER AS expected_periods
    FROM lifetimes
    WHERE midnight >= DATE '1996-10-08'
)
SELECT
    poc,
    trading_date,
    expected_periods,
    (expected_periods - count(*) FILTER (trading_period <= expected_periods))::INTEGER AS missing_periods,
    (count(*) FILTER (trading_period > expected_periods))::INTEGER AS surplus_periods
FROM calendar
LEFT JOIN clean_prices USING (poc, trading_date)
GROUP BY poc, trading_date, expected_periods
HAVING missing_periods > 0 OR surplus_periods > 0
