SELECT * EXCLUDE (season) FROM recent_prices WHERE poc IN ('OTA2201', 'BEN2201')
