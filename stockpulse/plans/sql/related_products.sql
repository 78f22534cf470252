WITH items AS (SELECT DISTINCT basket_id, product_name FROM basket_lines),
pairs AS (
  SELECT a.product_name AS product, b.product_name AS related_product, count(*) AS shared_baskets
  FROM items a JOIN items b ON a.basket_id = b.basket_id AND a.product_name <> b.product_name
  GROUP BY a.product_name, b.product_name HAVING count(*) >= 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY shared_baskets DESC, related_product) AS rank FROM pairs)
SELECT product, CAST(rank AS INTEGER) AS rank, related_product, shared_baskets FROM ranked WHERE rank <= 2
