SELECT
    poc,
    to_timestamp(min(start)) AS episode_start,
    to_timestamp(max(start) + 1800) AS episode_end,
    count(*) AS periods,
    max(price) AS peak_price,
    avg(price) AS avg_price
FROM (
    SELECT *, start - 1800 * row_number() OVER (PARTITION BY poc ORDER BY start) AS episode
    FROM regular_prices
    WHERE price > 500
)
GROUP BY poc, episode
