  SELECT *, CASE WHEN risk_rule <= 2 THEN 'HIGH_RISK' WHEN risk_rule = 3 THEN 'MEDIUM_RISK'
                 WHEN risk_rule <= 5 THEN 'OPPORTUNITY' ELSE 'STABLE' END AS risk_level,
         CASE WHEN conf > 0.7 THEN 'HIGH' WHEN conf > 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS confidence_tier
  FROM d2
