-- uses: hdr canon fpos norm clean acc
WITH perfile AS (
  SELECT upload_id, uploaded_at, product AS product_name, arg_max(inventory, line_no) AS inventory
  FROM acc GROUP BY upload_id, uploaded_at, product),
adj AS (
  SELECT p.upload_id, p.product_name, 'CSV_ADJUSTMENT' AS transaction_type,
         CAST(p.inventory - coalesce(p.prev, CAST(coalesce(m.current_inventory, 0) AS BIGINT)) AS BIGINT) AS quantity,
         coalesce(p.prev, CAST(coalesce(m.current_inventory, 0) AS BIGINT)) AS prev_stock, m.product_name AS in_master
  FROM (SELECT *, lag(inventory) OVER (PARTITION BY product_name ORDER BY uploaded_at, upload_id) AS prev FROM perfile) p
  LEFT JOIN product_master m ON p.product_name = m.product_name
  WHERE (p.prev IS NOT NULL OR m.product_name IS NOT NULL)
    AND p.inventory <> coalesce(p.prev, CAST(coalesce(m.current_inventory, 0) AS BIGINT)))
SELECT f.upload_id,
       CASE WHEN f.p_product IS NOT NULL AND f.p_price IS NOT NULL AND f.p_inventory IS NOT NULL THEN 'applied' ELSE 'rejected' END AS status,
       coalesce(c.products_updated, 0) AS products_updated, coalesce(a.n, 0) AS adjustments,
       coalesce(c.rejected_lines, 0) AS rejected_lines
FROM fpos f
LEFT JOIN (SELECT upload_id, count(DISTINCT product) FILTER (WHERE reject_reason IS NULL) AS products_updated,
                  count(DISTINCT line_no) FILTER (WHERE reject_reason = 'missing_product') AS rejected_lines
           FROM clean GROUP BY upload_id) c ON f.upload_id = c.upload_id
LEFT JOIN (SELECT upload_id, count(*) AS n FROM adj GROUP BY upload_id) a ON f.upload_id = a.upload_id
