SELECT regexp_extract(_source_file, '([0-9]{6})_FinalEnergyPrices', 1) AS source_month,
       count(*) AS raw_rows
FROM price_rows
GROUP BY source_month
ORDER BY source_month DESC
LIMIT 12
