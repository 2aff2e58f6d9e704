WITH fields AS (
    SELECT unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind,
           unnest(json_extract_string(doc, '$.*')) AS cell
    FROM @file_documents WHERE json_type(doc) = 'OBJECT'
),
known AS (SELECT field_name, nullif(kind, 'NULL') AS kind, cell FROM fields)
SELECT field_name,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT'))
                 AND count(TRY_CAST(cell AS BIGINT)) = count(kind) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            ELSE 'string' END AS data_type,
       CAST(row_number() OVER (ORDER BY field_name) AS INTEGER) AS field_position
FROM known
GROUP BY 1
