-- uses: daily h r agg f0 f d0 d1 d2 d3 d4 dec latest_quote market mp mpos dm sides seas summ qs tags cat words t1 t2 links
WITH enr AS (
  SELECT tags.question_id, tags.intent, tags.price_change_pct, links.product_name, summ.risk_level
  FROM tags JOIN links ON tags.question_id = links.question_id LEFT JOIN summ ON links.product_name = summ.product)
SELECT * FROM enr
