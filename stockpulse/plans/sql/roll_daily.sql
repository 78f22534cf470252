-- uses: daily ev cls led open sums bal bal2 days
SELECT coalesce(d.product_name, x.product_name) AS product_name, coalesce(d.sale_date, x.day) AS sale_date,
       CAST(coalesce(d.sales, 0) + coalesce(x.sold, 0) AS BIGINT) AS sales,
       CAST(coalesce(x.closing, d.inventory) AS BIGINT) AS inventory,
       CASE WHEN d.product_name IS NOT NULL THEN d.price ELSE m.price END AS price
FROM daily d FULL OUTER JOIN days x ON d.product_name = x.product_name AND d.sale_date = x.day
LEFT JOIN product_master m ON x.product_name = m.product_name
