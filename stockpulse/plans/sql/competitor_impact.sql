-- uses: daily h r agg f0 f base rej ok
WITH g AS (
  SELECT ok.*, base.* FROM ok JOIN base ON (ok.product_name IS NULL OR ok.product_name = base.product)
  WHERE ok.kind IN ('competitor'))
SELECT scenario_id, product, -(round_even((dr) * 10.0, 0) / 10.0 + 0.0) + 0.0 AS demand_impact_pct, -(round_even((dr) * 10.0, 0) / 10.0 + 0.0) + 0.0 AS revenue_impact_pct,
       q * (1.0 - dr / 100) AS new_daily_demand, CASE WHEN dr > 10 THEN 'MATCH_PRICE' ELSE 'MONITOR' END AS verdict
FROM (SELECT *, competitor_drop_pct * 0.7 AS dr FROM g) a
