  SELECT *,
    CAST(expiry_date - DATE '2025-07-01' AS INTEGER) AS days_to_expiry,
    CASE WHEN (expiry_date - DATE '2025-07-01') <= 1 THEN 'CRITICAL' WHEN (expiry_date - DATE '2025-07-01') <= 3 THEN 'HIGH' WHEN (expiry_date - DATE '2025-07-01') <= 7 THEN 'MEDIUM' ELSE 'NONE' END AS expiry_risk,
    (round_even((avg7) * 10.0, 0) / 10.0 + 0.0) AS avg_daily_sales,
    (round_even((trend) * 10.0, 0) / 10.0 + 0.0) AS demand_trend_pct,
    greatest(0.1, 1.0 - least(cv, 0.5)) AS conf
  FROM f
