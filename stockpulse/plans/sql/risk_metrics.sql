-- uses: daily h r agg f0 f
SELECT product, mu30 AS avg_sales, volatility30 AS volatility, days30 AS days_of_stock, price_stability,
       trend_7d, trend_30d, stockout AS stockout_risk FROM f
