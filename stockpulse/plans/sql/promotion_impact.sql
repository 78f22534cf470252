-- uses: daily h r agg f0 f base rej ok
WITH g AS (
  SELECT ok.*, base.* FROM ok JOIN base ON (ok.product_name IS NULL OR ok.product_name = base.product)
  WHERE ok.kind IN ('promotion'))
SELECT scenario_id, product, lift AS lift_pct, CAST(trunc(q2) AS BIGINT) AS new_daily_sales, (round_even((impact) * 100.0, 0) / 100.0 + 0.0) AS revenue_impact,
       impact > 0 AS is_profitable, CASE WHEN impact > 0 THEN 'RUN' ELSE 'MODIFY' END AS verdict
FROM (SELECT *, q2 * duration_days * p * (1.0 - discount_pct / 100) - q * duration_days * p AS impact
      FROM (SELECT *, q * (1.0 + lift / 100) AS q2 FROM (SELECT *, 2.0 * discount_pct AS lift FROM g) a) b) c
