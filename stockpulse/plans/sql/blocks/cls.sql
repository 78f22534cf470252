  SELECT ev.txn_id, ev.ts, ev.product_name, ev.quantity, ev.transaction_type,
    CASE WHEN ev.quantity <= 0 THEN 'bad_quantity'
         WHEN ev.transaction_type IS NULL OR ev.transaction_type NOT IN ('SALE', 'RESTOCK') THEN 'bad_type'
         WHEN m.product_name IS NULL THEN 'unknown_product' END AS reason
  FROM ev LEFT JOIN product_master m ON ev.product_name = m.product_name
