WITH spells AS (
    SELECT min(date) AS first_day, max(date) AS last_day, count(*)::INTEGER AS days,
           min(pct_of_mean) AS min_pct
    FROM (
        SELECT *, date - (row_number() OVER (ORDER BY date))::INTEGER AS spell
        FROM national_storage
        WHERE pct_of_mean < 70
    )
    GROUP BY spell
)
SELECT
    spells.*,
    count(avg_price) AS priced_days,
    avg(avg_price) AS avg_price,
    coalesce(sum(spike_periods), 0)::BIGINT AS spike_periods
FROM spells
LEFT JOIN daily_benchmark_prices ON poc = 'OTA2201' AND trading_date BETWEEN first_day AND last_day
GROUP BY ALL
