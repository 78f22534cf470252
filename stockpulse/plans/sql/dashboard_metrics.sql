-- uses: daily h r agg f0 f d0 d1 d2 d3 d4 dec latest_quote market mp mpos dm sides seas summ
SELECT count(*) FILTER (WHERE risk_level = 'HIGH_RISK') AS high_risk,
       count(*) FILTER (WHERE risk_level = 'MEDIUM_RISK') AS medium_risk,
       count(*) FILTER (WHERE risk_level = 'OPPORTUNITY') AS opportunity,
       count(*) FILTER (WHERE risk_level = 'STABLE') AS stable,
       coalesce(CAST(sum(CAST(current_inventory * current_price AS DECIMAL(38, 10))) AS DOUBLE), 0.0) AS inventory_value,
       CAST(sum(CAST(days_of_stock AS DECIMAL(20, 1))) FILTER (WHERE avg_daily_sales > 0) AS DOUBLE)
         / count(*) FILTER (WHERE avg_daily_sales > 0) AS avg_days_of_stock,
       count(*) FILTER (WHERE expiry_risk <> 'NONE') AS expiring_soon,
       coalesce((SELECT list(product ORDER BY demand_trend_pct DESC, product) FROM (SELECT * FROM summ ORDER BY demand_trend_pct DESC, product LIMIT 5)), []) AS top_growing,
       coalesce((SELECT list(product ORDER BY demand_trend_pct, product) FROM (SELECT * FROM summ ORDER BY demand_trend_pct, product LIMIT 5)), []) AS top_declining
FROM summ
