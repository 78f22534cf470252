  SELECT qs.question_id, coalesce(t1.p, t2.p) AS product_name,
         CAST(CASE WHEN t1.p IS NOT NULL THEN 1 WHEN t2.p IS NOT NULL THEN 2 END AS INTEGER) AS match_tier
  FROM qs LEFT JOIN t1 ON qs.question_id = t1.question_id LEFT JOIN t2 ON qs.question_id = t2.question_id
