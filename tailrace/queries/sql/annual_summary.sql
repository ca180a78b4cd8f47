WITH years AS (
    SELECT
        poc,
        year(trading_date)::INTEGER AS year,
        count(*) AS days,
        avg(avg_price) AS avg_price,
        sum(spike_periods)::BIGINT AS spike_periods
    FROM daily_benchmark_prices
    GROUP BY ALL
), dearest AS (
    SELECT
        poc,
        year(month) AS year,
        first(month ORDER BY price DESC, month) AS dearest_month,
        max(price) AS dearest_month_price
    FROM monthly_node_prices
    GROUP BY ALL
)
SELECT
    years.*,
    dearest_month,
    dearest_month_price,
    (rank() OVER (PARTITION BY poc ORDER BY avg_price DESC))::INTEGER AS year_rank
FROM years
JOIN dearest USING (poc, year)
