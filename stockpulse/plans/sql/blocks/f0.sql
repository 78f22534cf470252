  SELECT *,
    CASE WHEN n14 < 7 OR CAST(s14 AS DOUBLE) / n14 <= 0 THEN 0.0
         ELSE (CAST(6 * ((n14 + 1) * s14 - 2 * w14) AS DOUBLE) / CAST(n14 * (n14 * n14 - 1) AS DOUBLE))
              / greatest(CAST(s14 AS DOUBLE) / n14, 1.0) * 100 END AS trend,
    CASE WHEN n > 1 THEN sqrt(CAST(n * ss_all - s_all * s_all AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE)) END AS sd_all,
    CAST(s_all AS DOUBLE) / n AS mean_all,
    CAST(s30 AS DOUBLE) / n30 AS mu30,
    CASE WHEN n30 > 1 THEN sqrt(CAST(n30 * ss30 - s30 * s30 AS DOUBLE) / CAST(n30 * (n30 - 1) AS DOUBLE)) END AS sd30,
    CAST(i30 AS DOUBLE) / n30 AS inv30
  FROM agg
