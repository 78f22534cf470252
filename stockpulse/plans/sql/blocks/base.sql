  SELECT product, current_price AS p, current_inventory AS stock, avg7 AS q,
         (SELECT sum(CAST(greatest(1, trunc(avg7 * (1.0 + (trend / 100.0) * i / 7.0))) AS BIGINT)) FROM range(1, 8) t(i)) / 7.0 AS f
  FROM f
