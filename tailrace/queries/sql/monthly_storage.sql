SELECT date_trunc('month', date)::DATE AS month, avg(pct_of_mean) AS storage_pct_of_mean
FROM national_storage
GROUP BY 1
