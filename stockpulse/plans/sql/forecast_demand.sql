-- uses: daily h r agg f0 f
SELECT product, CAST(i AS INTEGER) AS day_index,
       CAST(greatest(1, trunc(avg7 * (1.0 + (trend / 100.0) * i / 7.0))) AS BIGINT) AS units
FROM f CROSS JOIN range(1, 8) AS t(i)
