-- uses: hdr canon fpos norm
SELECT upload_id, line_no, product, price, inventory, category, expiry_date, sale_date, sales, file_ok FROM norm
