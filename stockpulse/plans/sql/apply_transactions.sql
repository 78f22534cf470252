-- uses: ev cls led open sums bal bal2 applied
SELECT * FROM applied
