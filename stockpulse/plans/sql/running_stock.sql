-- uses: ev cls led open sums bal bal2
SELECT txn_id, product_name, balance_after FROM bal2
