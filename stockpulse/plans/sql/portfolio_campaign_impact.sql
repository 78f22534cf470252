-- uses: daily h r agg f0 f d0 d1 d2 d3 d4 dec rej ok seg
WITH per AS (
  SELECT scenario_id, p, q, (q * (1.0 + lift_pct / 100) - q) * p AS gain FROM seg WHERE kind = 'store_campaign'),
agg2 AS (SELECT scenario_id, count(*) AS products_impacted, sum(CAST(30.0 * q * p AS DECIMAL(38, 12))) AS base_revenue, sum(CAST((round_even((gain) * 100.0, 0) / 100.0 + 0.0) AS DECIMAL(38, 2))) AS revenue_change, CAST(NULL AS DOUBLE) AS base_demand, CAST(NULL AS DOUBLE) AS demand_change FROM per GROUP BY scenario_id),
rolled AS (
  SELECT ok.scenario_id, ok.segment, ok.ad_spend, ok.lift_pct, coalesce(agg2.products_impacted, 0) AS products_impacted,
         coalesce(CAST(agg2.base_revenue AS DOUBLE), 0.0) AS base, coalesce(CAST(agg2.revenue_change AS DOUBLE), 0.0) AS change,
         coalesce(CAST(agg2.base_demand AS DOUBLE), 0.0) AS dbase, coalesce(CAST(agg2.demand_change AS DOUBLE), 0.0) AS dchange
  FROM ok LEFT JOIN agg2 ON ok.scenario_id = agg2.scenario_id WHERE ok.kind = 'store_campaign')
SELECT scenario_id, segment, CAST(products_impacted AS BIGINT) AS products_impacted, (round_even((base) * 100.0, 0) / 100.0 + 0.0) AS base_revenue,
       (round_even((30.0 * change) * 100.0, 0) / 100.0 + 0.0) AS revenue_change, (round_even((30.0 * change - ad_spend) * 100.0, 0) / 100.0 + 0.0) AS net_gain,
       (round_even((CASE WHEN base > 0 THEN 30.0 * change / base * 100 ELSE 0.0 END) * 10.0, 0) / 10.0 + 0.0) AS revenue_change_pct,
       (round_even((30.0 * change / CASE WHEN ad_spend > 0 THEN ad_spend ELSE 1.0 END * 100) * 10.0, 0) / 10.0 + 0.0) AS return_on_spend_pct,
       (round_even((lift_pct) * 10.0, 0) / 10.0 + 0.0) AS demand_change_pct,
       CASE WHEN 30.0 * change - ad_spend > 0 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS verdict
FROM rolled
