WITH trades AS (
    SELECT
        poc,
        trading_date,
        trading_period <= periods_in_day AS in_time,
        price_nzd_mwh * 0.875 - min(price_nzd_mwh) OVER (
            PARTITION BY poc, trading_date ORDER BY trading_period
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS profit
    FROM clean_prices
    JOIN period_clock USING (trading_date, trading_period)
), days AS (
    SELECT poc, trading_date, greatest(max(profit) FILTER (in_time), 0) AS margin
    FROM trades
    GROUP BY poc, trading_date
)
SELECT
    poc,
    date_trunc('month', trading_date)::DATE AS month,
    count(*) AS days,
    avg(margin) AS avg_margin,
    max(margin) AS best_margin
FROM days
GROUP BY ALL
