-- uses: daily h r agg f0 f
SELECT product, 7 AS k, trend_7d AS trend_pct FROM f
UNION ALL SELECT product, 30 AS k, trend_30d AS trend_pct FROM f
