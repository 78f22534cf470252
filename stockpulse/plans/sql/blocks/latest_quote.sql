  SELECT product_name, competitor, arg_max(price, quote_date) AS price
  FROM competitor_quotes WHERE price IS NOT NULL GROUP BY product_name, competitor
