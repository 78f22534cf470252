WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY row_seq) AS first_k,
            row_number() OVER (PARTITION BY product_name ORDER BY row_seq DESC) AS last_k
  FROM store_history WHERE product_name IS NOT NULL AND sale_date IS NOT NULL)
SELECT f.product_name, f.category, CAST(coalesce(l.price, 0.0) AS DOUBLE) AS price,
       CAST(coalesce(l.inventory_level, 0) AS BIGINT) AS current_inventory
FROM (SELECT * FROM s WHERE first_k = 1) f JOIN (SELECT * FROM s WHERE last_k = 1) l USING (product_name)
