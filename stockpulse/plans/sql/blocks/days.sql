  SELECT product_name, CAST(timezone('UTC', ts) AS DATE) AS day,
         arg_min(balance_before, step) AS opening, arg_max(balance_after, step) AS closing,
         CAST(sum(CASE WHEN transaction_type = 'SALE' THEN -signed_quantity ELSE 0 END) AS BIGINT) AS sold,
         CAST(sum(CASE WHEN transaction_type = 'RESTOCK' THEN signed_quantity ELSE 0 END) AS BIGINT) AS restocked
  FROM bal2 GROUP BY product_name, CAST(timezone('UTC', ts) AS DATE)
