-- uses: daily h
SELECT product, CAST(row_number() OVER (ORDER BY product) AS INTEGER) AS position
FROM (SELECT DISTINCT product FROM h) p
