-- uses: daily h r agg f0 f d0 d1 d2 d3 d4 dec latest_quote market mp mpos dm sides seas summ
SELECT product, current_price, current_inventory, days_of_stock, demand_trend_pct, confidence_tier, expiry_risk,
       risk_level, risk_rule, pricing_action, pricing_rule, suggested_price, market_position, trend_band, alert
FROM summ
