-- uses: daily h r agg f0 f d0 d1 d2 d3 d4 dec latest_quote market mp mpos dm sides seas summ
SELECT category, risk_level, count(*) AS products, CAST(sum(current_inventory) AS BIGINT) AS stock_units,
       CAST(sum(CAST(current_inventory * current_price AS DECIMAL(38, 10))) AS DOUBLE) AS stock_value
FROM summ GROUP BY category, risk_level
