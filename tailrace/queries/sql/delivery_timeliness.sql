SELECT
    date_trunc('month', trading_date)::DATE AS month,
    count(*) AS periods,
    avg(first_days) AS avg_days_to_first,
    max(first_days) AS max_days_to_first,
    avg(last_days) AS avg_days_to_last,
    max(last_days) AS max_days_to_last
FROM (
    SELECT
        trading_date,
        epoch(timezone('Pacific/Auckland', (trading_date + 1)::TIMESTAMP)) AS day_end,
        (epoch(min(ingested_at)) - day_end) / 86400 AS first_days,
        (epoch(max(ingested_at)) - day_end) / 86400 AS last_days
    FROM valid_prices
    GROUP BY trading_date, trading_period, poc
)
GROUP BY ALL
