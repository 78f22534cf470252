  SELECT product, dayname(date) AS day, avg(sales) AS mean FROM h GROUP BY product, dayname(date)
