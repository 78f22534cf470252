-- uses: daily h r agg f0 f d0 d1 d2 d3 d4 dec
SELECT product, current_inventory, avg_daily_sales, days_of_stock, expiry_risk, risk_level,
       CAST(risk_rule AS INTEGER) AS risk_rule FROM dec
