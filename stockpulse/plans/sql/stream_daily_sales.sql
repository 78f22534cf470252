-- uses: ev cls led
SELECT product_name, CAST(timezone('UTC', ts) AS DATE) AS sale_day, CAST(sum(-signed_quantity) AS BIGINT) AS units_sold
FROM led WHERE transaction_type = 'SALE' GROUP BY product_name, CAST(timezone('UTC', ts) AS DATE)
