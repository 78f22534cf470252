-- uses: daily h r agg f0 f base
SELECT product, p, stock, q, f FROM base
