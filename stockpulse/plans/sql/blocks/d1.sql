  SELECT *, CASE WHEN avg_daily_sales > 0 THEN current_inventory / avg_daily_sales ELSE 999.0 END AS days_raw FROM d0
