-- uses: daily h r agg f0 f ev cls led
SELECT f.product, f.last_date AS date, CAST(f.last_day_sales + coalesce(s.sold, 0) AS BIGINT) AS sales,
       CAST(greatest(0, f.current_inventory - coalesce(s.sold, 0)) AS BIGINT) AS inventory
FROM f LEFT JOIN (SELECT product_name, sum(-signed_quantity) AS sold FROM led WHERE transaction_type = 'SALE'
                  GROUP BY product_name) s ON f.product = s.product_name
