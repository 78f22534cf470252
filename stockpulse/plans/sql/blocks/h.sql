  SELECT d.product_name AS product, m.category, d.sale_date AS date, d.sales, d.inventory, d.price, e.expiry_date,
         d.sales / CAST(CASE WHEN d.inventory = 0 THEN 1 ELSE d.inventory END AS DOUBLE) AS sales_velocity
  FROM daily d JOIN product_master m ON d.product_name = m.product_name
  LEFT JOIN (SELECT product_name, min(expiry_date) AS expiry_date FROM stock_batches GROUP BY product_name) e
    ON d.product_name = e.product_name
