SELECT * EXCLUDE (failed_rules) FROM judged_prices WHERE len(failed_rules) = 0
