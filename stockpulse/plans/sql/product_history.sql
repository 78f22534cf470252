-- uses: daily h
SELECT product, date, sales, inventory, price, expiry_date FROM h
WHERE lower(product) IN ('morning dew toned milk (1l)', 'kiran sugar (1kg)', 'no such product')
