  SELECT led.*, o.opening,
         o.opening + sum(signed_quantity) OVER w AS s,
         row_number() OVER w AS step
  FROM led JOIN open o USING (product_name)
  WINDOW w AS (PARTITION BY product_name ORDER BY ts, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
