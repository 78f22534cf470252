-- uses: ev cls led
SELECT txn_id, product_name, quantity, transaction_type, reason FROM cls WHERE reason IS NOT NULL
