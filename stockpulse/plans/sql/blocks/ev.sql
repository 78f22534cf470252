  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY txn_id) AS k FROM pos_transactions) t WHERE k = 1
