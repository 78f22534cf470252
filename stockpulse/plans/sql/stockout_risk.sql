-- uses: daily h r agg f0 f
SELECT product, stockout AS stockout_risk FROM f
