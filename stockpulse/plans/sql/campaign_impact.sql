-- uses: daily h r agg f0 f base rej ok
WITH g AS (
  SELECT ok.*, base.* FROM ok JOIN base ON (ok.product_name IS NULL OR ok.product_name = base.product)
  WHERE ok.kind IN ('campaign'))
SELECT scenario_id, product, (round_even((gain) * 100.0, 0) / 100.0 + 0.0) AS daily_revenue_gain, (round_even((be) * 10.0, 0) / 10.0 + 0.0) AS break_even_days,
       CASE WHEN be < 7 THEN 'RUN_CAMPAIGN' ELSE 'REDUCE_COST' END AS verdict
FROM (SELECT *, CASE WHEN gain <= 0 THEN 999.0 ELSE ad_spend / gain END AS be
      FROM (SELECT *, (q * (1.0 + lift_pct / 100) - q) * p AS gain FROM g) a) b
