-- uses: ev cls led open sums bal bal2 days
SELECT * FROM days
