-- uses: daily h r agg f0 f
SELECT product, CAST(sum(units) AS BIGINT) AS total_units, sum(units) / 7.0 AS daily_mean,
       CASE WHEN max(t) > 0 THEN 'increasing' ELSE 'decreasing' END AS direction
FROM (SELECT product, (round_even((trend) * 10.0, 0) / 10.0 + 0.0) AS t,
             CAST(greatest(1, trunc(avg7 * (1.0 + (trend / 100.0) * i / 7.0))) AS BIGINT) AS units
      FROM f CROSS JOIN range(1, 8) AS r(i)) x
GROUP BY product
