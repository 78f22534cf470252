-- uses: daily h r agg f0 f
SELECT product, last_date, current_price, current_inventory, last_day_sales, avg7 AS avg_sales_7 FROM f
