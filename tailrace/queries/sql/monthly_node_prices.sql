SELECT poc, date_trunc('month', trading_date)::DATE AS month, avg(avg_price) AS price
FROM daily_node_prices
GROUP BY ALL
