SELECT product_name, CAST(coalesce(current_inventory, 0) AS BIGINT) AS opening FROM product_master
