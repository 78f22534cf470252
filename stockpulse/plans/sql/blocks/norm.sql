  SELECT l.upload_id, l.line_no,
    CASE WHEN p_product IS NOT NULL AND len(l.cells) >= p_product THEN l.cells[p_product] END AS product, CASE WHEN p_price IS NOT NULL AND len(l.cells) >= p_price THEN l.cells[p_price] END AS price, CASE WHEN p_inventory IS NOT NULL AND len(l.cells) >= p_inventory THEN l.cells[p_inventory] END AS inventory, CASE WHEN p_category IS NOT NULL AND len(l.cells) >= p_category THEN l.cells[p_category] END AS category, CASE WHEN p_expiry_date IS NOT NULL AND len(l.cells) >= p_expiry_date THEN l.cells[p_expiry_date] END AS expiry_date, CASE WHEN p_sale_date IS NOT NULL AND len(l.cells) >= p_sale_date THEN l.cells[p_sale_date] END AS sale_date, CASE WHEN p_sales IS NOT NULL AND len(l.cells) >= p_sales THEN l.cells[p_sales] END AS sales,
    (p_product IS NOT NULL AND p_price IS NOT NULL AND p_inventory IS NOT NULL) AS file_ok,
    p_category IS NOT NULL AS has_category, p_sales IS NOT NULL AS has_sales,
    (p_sale_date IS NOT NULL AND p_sales IS NOT NULL) AS has_date_sales, fpos.uploaded_at
  FROM upload_lines l JOIN fpos ON l.upload_id = fpos.upload_id
