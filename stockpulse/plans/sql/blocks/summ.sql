  SELECT dec.product, dec.current_price, dec.current_inventory, dec.days_of_stock, dec.demand_trend_pct,
         dec.confidence_tier, dec.expiry_risk, dec.risk_level, CAST(dec.risk_rule AS INTEGER) AS risk_rule,
         dec.pricing_action, CAST(dec.pricing_rule AS INTEGER) AS pricing_rule, dec.suggested_price,
         mpos.market_position,
         CASE WHEN dec.demand_trend_pct > 5 THEN 'rising' WHEN dec.demand_trend_pct < -5 THEN 'falling' ELSE 'stable' END AS trend_band,
         dec.expiry_risk <> 'NONE' AS alert,
         dec.avg_daily_sales, dec.days_to_expiry, dec.category, seas.pattern
  FROM dec LEFT JOIN mpos ON dec.product = mpos.product LEFT JOIN seas ON dec.product = seas.product
