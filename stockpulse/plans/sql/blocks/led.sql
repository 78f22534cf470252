  SELECT txn_id, ts, product_name, transaction_type,
         CASE WHEN transaction_type = 'SALE' THEN -quantity ELSE quantity END AS signed_quantity
  FROM cls WHERE reason IS NULL
