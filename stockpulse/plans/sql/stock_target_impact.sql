-- uses: daily h r agg f0 f base rej ok
WITH g AS (
  SELECT ok.*, base.* FROM ok JOIN base ON (ok.product_name IS NULL OR ok.product_name = base.product)
  WHERE ok.kind IN ('stock_days', 'stock_units'))
SELECT scenario_id, product, (round_even((chg) * 10.0, 0) / 10.0 + 0.0) AS stock_change_pct, (round_even((red) * 10.0, 0) / 10.0 + 0.0) AS stockout_reduction_pct,
       (round_even((hold) * 100.0, 0) / 100.0 + 0.0) AS holding_cost_change, (round_even((lost) * 10.0, 0) / 10.0 + 0.0) AS lost_sales_pct,
       CASE WHEN red > 20 AND (chg > 0 OR d0 = 0) THEN 'INCREASE' WHEN chg < 0 AND hold > 10 THEN 'DECREASE' ELSE 'HOLD' END AS verdict
FROM (SELECT *, CASE WHEN d0 = 0 THEN 40.0 WHEN chg > 0 THEN least(40.0, 0.8 * chg) ELSE 0.0 END AS red,
             (d1 - d0) * q * p * 0.001 AS hold,
             CASE WHEN d1 < 7 AND d0 >= 7 THEN (7.0 - d1) * 5 ELSE 0.0 END AS lost
      FROM (SELECT *, CASE WHEN d0 <> 0 THEN (d1 - d0) / d0 * 100 END AS chg
            FROM (SELECT *, CASE WHEN kind = 'stock_days' THEN target_days
                                 WHEN q > 0 THEN target_units / q ELSE 999.0 END AS d1,
                         stock / CASE WHEN q > 0 THEN q ELSE 1.0 END AS d0 FROM g) a) b) c
