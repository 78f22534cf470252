-- uses: daily h r agg f0 f d0 d1 d2 d3 d4 dec
SELECT product,
  CASE WHEN expiry_risk = 'CRITICAL' THEN 'Emergency Sale Required' WHEN expiry_risk = 'HIGH' THEN 'Clearance Sale'
       WHEN risk_level = 'HIGH_RISK' THEN 'Reduce Stock' WHEN risk_level = 'OPPORTUNITY' THEN 'Buy More Stock'
       ELSE 'Keep as is' END AS stock_action,
  CAST(trunc(CASE WHEN pricing_action IN ('INCREASE', 'DECREASE') THEN suggested_price ELSE current_price END) AS BIGINT) AS guidance_price,
  CASE WHEN demand_trend_pct > 0 THEN 'rising' ELSE 'falling' END AS trend_word,
  confidence_tier
FROM dec
