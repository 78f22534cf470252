  SELECT o.product_name, o.opening AS opening_inventory,
         coalesce(c.closing, o.opening) AS closing_inventory,
         coalesce(c.units_sold, 0) AS units_sold, coalesce(c.units_restocked, 0) AS units_restocked,
         coalesce(c.events, 0) AS events
  FROM open o LEFT JOIN (
    SELECT product_name, arg_max(balance_after, step) AS closing,
           CAST(sum(CASE WHEN transaction_type = 'SALE' THEN -signed_quantity ELSE 0 END) AS BIGINT) AS units_sold,
           CAST(sum(CASE WHEN transaction_type = 'RESTOCK' THEN signed_quantity ELSE 0 END) AS BIGINT) AS units_restocked,
           count(*) AS events
    FROM bal2 GROUP BY product_name) c USING (product_name)
