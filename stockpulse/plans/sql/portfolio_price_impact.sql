-- uses: daily h r agg f0 f d0 d1 d2 d3 d4 dec rej ok seg
WITH per AS (
  SELECT scenario_id, p, q, p * (1.0 + price_change_pct / 100) AS p2,
         greatest(0.0, q * (1.0 - 1.2 * price_change_pct / 100)) AS q2 FROM seg WHERE kind = 'store_price'),
agg2 AS (SELECT scenario_id, count(*) AS products_impacted, sum(CAST(30.0 * q * p AS DECIMAL(38, 12))) AS base_revenue, sum(CAST(30.0 * (q2 * p2 - q * p) AS DECIMAL(38, 12))) AS revenue_change, sum(CAST(30.0 * q AS DECIMAL(38, 12))) AS base_demand, sum(CAST(30.0 * (q2 - q) AS DECIMAL(38, 12))) AS demand_change FROM per GROUP BY scenario_id),
rolled AS (
  SELECT ok.scenario_id, ok.segment, ok.ad_spend, ok.lift_pct, coalesce(agg2.products_impacted, 0) AS products_impacted,
         coalesce(CAST(agg2.base_revenue AS DOUBLE), 0.0) AS base, coalesce(CAST(agg2.revenue_change AS DOUBLE), 0.0) AS change,
         coalesce(CAST(agg2.base_demand AS DOUBLE), 0.0) AS dbase, coalesce(CAST(agg2.demand_change AS DOUBLE), 0.0) AS dchange
  FROM ok LEFT JOIN agg2 ON ok.scenario_id = agg2.scenario_id WHERE ok.kind = 'store_price')
SELECT scenario_id, segment, CAST(products_impacted AS BIGINT) AS products_impacted, (round_even((base) * 100.0, 0) / 100.0 + 0.0) AS base_revenue,
       (round_even((change) * 100.0, 0) / 100.0 + 0.0) AS revenue_change,
       (round_even((CASE WHEN base > 0 THEN change / base * 100 ELSE 0.0 END) * 10.0, 0) / 10.0 + 0.0) AS revenue_change_pct,
       (round_even((CASE WHEN dbase > 0 THEN dchange / dbase * 100 ELSE 0.0 END) * 10.0, 0) / 10.0 + 0.0) AS demand_change_pct,
       CASE WHEN change > 0 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS verdict
FROM rolled
