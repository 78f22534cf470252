-- uses: daily h r agg f0 f d0 d1 d2 d3 d4 dec latest_quote market mp mpos dm sides seas summ
SELECT product, days_of_stock, demand_trend_pct, risk_rule FROM summ WHERE risk_level = 'HIGH_RISK'
