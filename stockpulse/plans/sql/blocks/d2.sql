  SELECT *, (round_even((days_raw) * 10.0, 0) / 10.0 + 0.0) AS days_of_stock,
    CASE WHEN expiry_risk = 'CRITICAL' THEN 1
         WHEN days_raw > 21 AND demand_trend_pct < -5 THEN 2
         WHEN days_raw > 14 AND demand_trend_pct < 0 THEN 3
         WHEN days_raw < 3 AND demand_trend_pct > 10 THEN 4
         WHEN days_raw < 7 AND demand_trend_pct > 5 THEN 5 ELSE 6 END AS risk_rule
  FROM d1
