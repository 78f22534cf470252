SELECT *, CASE WHEN risk_level = 'HIGH_RISK' AND days_of_stock > 21 THEN 1 WHEN risk_level = 'OPPORTUNITY' AND demand_trend_pct > 15 THEN 2 WHEN demand_trend_pct > 10 AND days_of_stock < 10 THEN 3 WHEN demand_trend_pct < -10 AND days_of_stock > 14 THEN 4 WHEN abs(demand_trend_pct) < 5 AND days_of_stock > 7 AND days_of_stock < 14 THEN 5 WHEN price_volatility > 0.15 THEN 6 ELSE 7 END AS pricing_rule FROM d3
