-- uses: daily h r agg f0 f
SELECT product, (round_even((price_volatility) * 1000.0, 0) / 1000.0 + 0.0) AS price_volatility FROM f
