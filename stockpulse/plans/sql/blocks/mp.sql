  SELECT f.product, coalesce(m.competitor_count, 0) AS competitor_count, m.market,
         (f.current_price - m.market) / m.market * 100 AS gap
  FROM f LEFT JOIN market m ON f.product = m.product_name
