  SELECT *, coalesce(lag(balance_after) OVER (PARTITION BY product_name ORDER BY ts, txn_id), opening) AS balance_before
  FROM bal
