-- uses: daily h r agg f0 f base rej ok
WITH g AS (
  SELECT ok.*, base.* FROM ok JOIN base ON (ok.product_name IS NULL OR ok.product_name = base.product)
  WHERE ok.kind IN ('price'))
SELECT scenario_id, product, (round_even((dp) * 10.0, 0) / 10.0 + 0.0) AS price_change_pct, (round_even((dq) * 10.0, 0) / 10.0 + 0.0) AS demand_change_pct,
       CAST(trunc(greatest(0.0, q2)) AS BIGINT) AS new_daily_demand, CAST(trunc(greatest(0.0, f2)) AS BIGINT) AS new_forecast_daily,
       (round_even((drev) * 10.0, 0) / 10.0 + 0.0) AS revenue_change_pct,
       CASE WHEN drev > 0 THEN 'INCREASE' WHEN drev < -5 THEN 'DECREASE' ELSE 'HOLD' END AS verdict
FROM (SELECT *, CASE WHEN q * p <= 0 THEN 0.0 ELSE (q2 * new_price - q * p) / (q * p) * 100 END AS drev
      FROM (SELECT *, q * (1.0 + dq / 100) AS q2, f * (1.0 + dq / 100) AS f2
            FROM (SELECT *, -1.2 * dp AS dq FROM (SELECT *, (new_price - p) / p * 100 AS dp FROM g WHERE p > 0) a) b) c) d
