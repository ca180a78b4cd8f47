SELECT poc, year, percentile, periods, prices[greatest(1, (percentile * periods + 99) // 100)] AS price
FROM (SELECT *, unnest(range(0, 101, 5))::INTEGER AS percentile FROM yearly_price_lists)
