  SELECT *, CAST(s - least(0, min(s) OVER w) AS BIGINT) AS balance_after
  FROM sums WINDOW w AS (PARTITION BY product_name ORDER BY ts, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
