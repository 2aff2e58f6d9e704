WITH listed AS (
    SELECT DISTINCT @string(file) AS source_name
    FROM @lookup_documents WHERE file_name = 'manifest.json'
),
files AS (
    SELECT file_name, json_array_length(@json(file_text, ARRAY)) AS elements
    FROM (SELECT * FROM lookup_files WHERE file_name <> 'bulk_orders.json'
          UNION ALL
          SELECT 'bulk_orders.json', file_text FROM order_files)
)
SELECT source_name,
       count(file_name) AS files_found,
       count(file_name) - count(elements) AS files_rejected,
       CAST(coalesce(sum(elements), 0) AS BIGINT) AS row_count,
       CASE WHEN count(file_name) = 0 THEN 'missing'
            WHEN count(elements) = 0 THEN 'failed'
            WHEN count(elements) < count(file_name) THEN 'partial'
            ELSE 'loaded' END AS load_status
FROM listed LEFT JOIN files ON file_name = source_name || '.json'
WHERE source_name IS NOT NULL
GROUP BY source_name
