-- uses: daily h r agg f0 f d0 d1 d2 d3 d4 dec
SELECT product, expiry_date, days_to_expiry, expiry_risk FROM dec
