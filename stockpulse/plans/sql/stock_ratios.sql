-- uses: daily h
SELECT product, date, sales_velocity,
       inventory / CASE WHEN m7 = 0 THEN 1.0 ELSE m7 END AS days_of_stock
FROM (SELECT *, avg(sales) OVER (PARTITION BY product ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS m7 FROM h) t
