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
SELECT upload_id, product_name, transaction_type, quantity FROM adj
