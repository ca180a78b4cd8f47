SELECT * FROM monthly_benchmark_prices JOIN monthly_storage USING (month)
