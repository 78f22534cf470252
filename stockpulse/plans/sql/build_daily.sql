-- uses: daily
SELECT product_name, sale_date, sales, inventory, price FROM daily
