  SELECT upload_id, uploaded_at, unnest(headers) AS header, unnest(generate_series(1, len(headers))) AS pos FROM upload_files
