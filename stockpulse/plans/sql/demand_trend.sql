-- uses: daily h r agg f0 f
SELECT product, n14 AS rows_used, (round_even((trend) * 10.0, 0) / 10.0 + 0.0) AS demand_trend_pct FROM f
