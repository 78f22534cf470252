-- uses: hdr canon fpos norm clean acc
SELECT upload_id, CAST(NULL AS BIGINT) AS line_no, 'missing_column' AS reason,
       list_filter([CASE WHEN p_product IS NULL THEN 'product' END, CASE WHEN p_price IS NULL THEN 'price' END,
                    CASE WHEN p_inventory IS NULL THEN 'inventory' END], lambda x: x IS NOT NULL) AS missing
FROM fpos WHERE p_product IS NULL OR p_price IS NULL OR p_inventory IS NULL
UNION ALL
SELECT upload_id, line_no, 'missing_product' AS reason, CAST([] AS VARCHAR[]) AS missing FROM clean WHERE reject_reason = 'missing_product'
