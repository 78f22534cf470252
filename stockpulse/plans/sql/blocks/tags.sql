  SELECT question_id, CASE WHEN regexp_matches(t, 'forecast|predict|demand|how many|sales next|will.*sell|expected sales') THEN 'forecast' WHEN regexp_matches(t, 'price|pricing|cost|how much should') THEN 'pricing' WHEN regexp_matches(t, 'stock|inventory|running out') THEN 'inventory' WHEN regexp_matches(t, 'what if|simulate|scenario|if i|happens if|reduce.*by|increase.*by') THEN 'simulation' WHEN regexp_matches(t, 'compare|vs|versus|better|worse|which product|best|worst') THEN 'comparison' WHEN regexp_matches(t, 'risk|opportunity|danger|problem|expiring|expire|clearance') THEN 'risk' ELSE 'general' END AS intent,
    CASE WHEN contains(t, 'price') AND regexp_extract(t, '([0-9]+(\.[0-9]+)?)', 1) <> '' THEN
      (CASE WHEN contains(t, 'reduce') OR contains(t, 'decrease') THEN -1.0 ELSE 1.0 END)
      * CAST(regexp_extract(t, '([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) + 0.0 END AS price_change_pct
  FROM qs
