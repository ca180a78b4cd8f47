SELECT *, CASE
    WHEN month(trading_date) BETWEEN 3 AND 5 THEN 'Autumn'
    WHEN month(trading_date) BETWEEN 6 AND 8 THEN 'Winter'
    WHEN month(trading_date) BETWEEN 9 AND 11 THEN 'Spring'
    ELSE 'Summer'
END AS season
FROM clean_prices
WHERE trading_date >= DATE '2025-09-01'
