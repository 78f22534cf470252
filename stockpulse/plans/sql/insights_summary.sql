-- uses: daily h r agg f0 f d0 d1 d2 d3 d4 dec latest_quote market mp mpos dm sides seas summ
SELECT count(*) AS total_products,
       count(*) FILTER (WHERE risk_level = 'HIGH_RISK') AS high_risk_count,
       count(*) FILTER (WHERE risk_level = 'OPPORTUNITY') AS opportunity_count,
       coalesce((SELECT list(product ORDER BY product) FROM (SELECT product FROM summ WHERE risk_level = 'HIGH_RISK' ORDER BY product LIMIT 10)), []) AS high_risk_names,
       coalesce((SELECT list(product ORDER BY product) FROM (SELECT product FROM summ WHERE risk_level = 'OPPORTUNITY' ORDER BY product LIMIT 10)), []) AS opportunity_names
FROM summ
