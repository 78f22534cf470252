-- uses: ev cls led
SELECT txn_id, timezone('UTC', ts) AS ts, product_name, transaction_type, signed_quantity FROM led
