  SELECT product, best_day, worst_day,
    CASE WHEN we IS NULL THEN NULL WHEN wd IS NULL OR wd = 0 THEN 0.0 ELSE (round_even(((we - wd) / wd * 100) * 10.0, 0) / 10.0 + 0.0) END AS weekend_lift_pct,
    CASE WHEN we > wd * 1.2 THEN 'Weekend Peak' WHEN we < wd * 0.8 THEN 'Weekday Peak' ELSE 'Consistent Daily' END AS pattern
  FROM sides
