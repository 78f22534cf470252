  SELECT f.upload_id, f.uploaded_at,
    min(canon.pos) FILTER (WHERE canon.c = 'product') AS p_product, min(canon.pos) FILTER (WHERE canon.c = 'inventory') AS p_inventory, min(canon.pos) FILTER (WHERE canon.c = 'price') AS p_price, min(canon.pos) FILTER (WHERE canon.c = 'category') AS p_category, min(canon.pos) FILTER (WHERE canon.c = 'expiry_date') AS p_expiry_date, min(canon.pos) FILTER (WHERE canon.c = 'sales') AS p_sales, min(canon.pos) FILTER (WHERE canon.c = 'sale_date') AS p_sale_date
  FROM upload_files f LEFT JOIN canon ON f.upload_id = canon.upload_id GROUP BY f.upload_id, f.uploaded_at
