-- uses: daily h r agg f0 f d0 d1 d2 d3 d4 dec latest_quote market mp mpos dm sides seas summ
SELECT product, days_to_expiry, current_inventory, current_inventory * current_price AS stock_value, suggested_price, risk_level
FROM summ WHERE expiry_risk IN ('CRITICAL', 'HIGH') AND current_inventory > 0
