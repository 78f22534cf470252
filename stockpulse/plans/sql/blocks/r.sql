  SELECT *, row_number() OVER (PARTITION BY product ORDER BY date DESC) AS rn,
         count(*) OVER (PARTITION BY product) AS n
  FROM h
