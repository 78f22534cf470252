  SELECT product_name, sale_date,
         CAST(coalesce(units_sold, 0) AS BIGINT) AS sales,
         CAST(coalesce(inventory_level, 0) AS BIGINT) AS inventory,
         CAST(coalesce(price, 0.0) AS DOUBLE) AS price
  FROM (SELECT *, row_number() OVER (PARTITION BY product_name, sale_date ORDER BY row_seq) AS k
        FROM store_history WHERE product_name IS NOT NULL AND sale_date IS NOT NULL) t
  WHERE k = 1
