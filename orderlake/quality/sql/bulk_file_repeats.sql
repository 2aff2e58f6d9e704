SELECT file_path, arrived_at,
       first_value(file_path) OVER (PARTITION BY file_text ORDER BY arrived_at, file_path)
           AS original_path,
       CAST(json_array_length(@json(file_text, ARRAY)) AS BIGINT) AS order_count
FROM order_files
QUALIFY order_count > 0 AND file_path <> original_path
