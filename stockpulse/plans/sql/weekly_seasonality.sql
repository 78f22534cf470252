-- uses: daily h dm sides seas
SELECT product, best_day, worst_day, weekend_lift_pct, pattern FROM seas
