-- uses: hdr canon fpos norm clean acc
SELECT upload_id, line_no, product, price, inventory, category, expiry_date, sale_date, sales, reject_reason FROM clean
