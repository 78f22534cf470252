  SELECT product_name, count(*) AS competitor_count, CAST(sum(CAST(price AS DECIMAL(38, 10))) AS DOUBLE) / count(*) AS market
  FROM latest_quote GROUP BY product_name
