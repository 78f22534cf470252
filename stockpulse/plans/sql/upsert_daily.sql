-- uses: daily hdr canon fpos norm clean acc
WITH lastd AS (
  SELECT product AS product_name, sale_date,
         arg_max(struct_pack(s := sales, i := inventory, p := price), struct_pack(a := uploaded_at, b := upload_id, c := line_no)) AS u
  FROM acc WHERE has_date_sales AND sale_date IS NOT NULL GROUP BY product, sale_date)
SELECT d.product_name, d.sale_date, d.sales, d.inventory, d.price FROM daily d
WHERE NOT EXISTS (SELECT 1 FROM lastd x WHERE x.product_name = d.product_name AND x.sale_date = d.sale_date)
UNION ALL
SELECT product_name, sale_date, u.s, u.i, u.p FROM lastd
