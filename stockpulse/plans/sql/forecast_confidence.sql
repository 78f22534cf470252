-- uses: daily h r agg f0 f
SELECT product, (round_even((c) * 100.0, 0) / 100.0 + 0.0) AS confidence_score,
       CASE WHEN c > 0.7 THEN 'HIGH' WHEN c > 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS confidence_tier
FROM (SELECT product, greatest(0.1, 1.0 - least(cv, 0.5)) AS c FROM f) t
