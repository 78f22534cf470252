-- uses: ev cls led open sums bal bal2
SELECT txn_id, product_name, timezone('UTC', ts) AS ts FROM bal2 WHERE balance_before > 0 AND balance_after = 0
