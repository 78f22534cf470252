-- uses: ev cls led
WITH sold AS (
  SELECT product_name, CAST(sum(-signed_quantity) AS BIGINT) AS sold FROM led WHERE transaction_type = 'SALE' GROUP BY product_name),
dep AS (
  SELECT b.batch_id, b.product_name,
         CASE WHEN b.quantity > 0 THEN least(b.quantity, greatest(0, c - coalesce(s.sold, 0))) ELSE b.quantity END AS quantity
  FROM (SELECT *, sum(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) OVER (
               PARTITION BY product_name ORDER BY expiry_date NULLS FIRST, batch_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
        FROM stock_batches) b
  LEFT JOIN sold s USING (product_name))
SELECT batch_id, product_name, CAST(quantity AS BIGINT) AS quantity FROM dep
