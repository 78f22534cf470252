  SELECT upload_id, line_no, product, (CASE WHEN regexp_full_match(trim(price), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(price) AS DOUBLE) ELSE 0.0 END) AS price,
    CAST(trunc((CASE WHEN regexp_full_match(trim(inventory), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(inventory) AS DOUBLE) ELSE 0.0 END)) AS BIGINT) AS inventory,
    CASE WHEN NOT has_category THEN 'General' WHEN category IS NULL OR trim(category) = '' THEN NULL ELSE category END AS category,
    (CASE WHEN regexp_full_match(split_part(expiry_date, ' ', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(split_part(expiry_date, ' ', 1), '%Y-%m-%d') AS DATE) END) AS expiry_date, (CASE WHEN regexp_full_match(split_part(sale_date, ' ', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(split_part(sale_date, ' ', 1), '%Y-%m-%d') AS DATE) END) AS sale_date,
    CASE WHEN has_sales THEN CAST(trunc((CASE WHEN regexp_full_match(trim(sales), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(sales) AS DOUBLE) ELSE 0.0 END)) AS BIGINT) END AS sales,
    CASE WHEN product IS NULL OR trim(product) = '' THEN 'missing_product' END AS reject_reason,
    uploaded_at, has_date_sales
  FROM (SELECT *, row_number() OVER (PARTITION BY upload_id, line_no ORDER BY line_no) AS k FROM norm WHERE file_ok) t
  WHERE k = 1
