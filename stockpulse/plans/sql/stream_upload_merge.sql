-- uses: hdr canon fpos norm clean acc
WITH lastline AS (
  SELECT product, arg_max(struct_pack(category := category, price := price, inventory := inventory),
                          struct_pack(a := uploaded_at, b := upload_id, c := line_no)) AS u
  FROM acc GROUP BY product),
nextp AS (
  SELECT coalesce(m.product_name, l.product) AS product_name,
         CASE WHEN l.product IS NOT NULL THEN l.u.category ELSE m.category END AS category,
         CASE WHEN l.product IS NOT NULL THEN l.u.price ELSE m.price END AS price,
         CASE WHEN l.product IS NOT NULL THEN l.u.inventory ELSE m.current_inventory END AS current_inventory
  FROM product_master m FULL OUTER JOIN lastline l ON m.product_name = l.product)
SELECT * FROM nextp
