SELECT upload_id, pos, CASE WHEN lower(trim(header)) IN ('product', 'item', 'name', 'product name', 'product_name') THEN 'product' WHEN lower(trim(header)) IN ('inventory', 'qty', 'stock', 'current inventory', 'inventory_level') THEN 'inventory' WHEN lower(trim(header)) IN ('price', 'cost', 'unit price', 'selling price') THEN 'price' WHEN lower(trim(header)) IN ('category', 'cat') THEN 'category' WHEN lower(trim(header)) IN ('expiry_date', 'expiration', 'expiry') THEN 'expiry_date' WHEN lower(trim(header)) IN ('sales', 'units_sold', 'sold') THEN 'sales' WHEN lower(trim(header)) IN ('date') THEN 'sale_date' END AS c FROM hdr
