-- uses: hdr canon fpos norm clean acc
WITH lastb AS (
  SELECT product AS product_name,
         arg_max(struct_pack(q := inventory, e := expiry_date, t := uploaded_at),
                 struct_pack(a := uploaded_at, b := upload_id, c := line_no)) AS u
  FROM acc GROUP BY product)
SELECT product_name, quantity, expiry_date, entry_date FROM stock_batches
WHERE product_name NOT IN (SELECT product_name FROM lastb)
UNION ALL
SELECT product_name, u.q AS quantity, u.e AS expiry_date, CAST(timezone('UTC', u.t) AS DATE) AS entry_date FROM lastb
