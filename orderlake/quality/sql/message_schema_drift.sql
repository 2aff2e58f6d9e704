WITH fields AS (
    SELECT * FROM (
        SELECT topic, msg_partition, msg_offset, msg_timestamp,
               unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind,
               unnest(json_extract_string(doc, '$.*')) AS cell,
               unnest(range(len(json_keys(doc)))) AS place
        FROM @message_documents)
    QUALIFY row_number() OVER (
        PARTITION BY topic, msg_partition, msg_offset, field_name ORDER BY place DESC) = 1
),
counts AS (
    SELECT CAST(msg_timestamp AS DATE) AS arrival_date, field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN lower(kind)
                WHEN regexp_full_match(cell, '-?\d+') THEN 'integer'
                ELSE 'decimal' END AS value_kind,
           count(*) AS message_count
    FROM fields GROUP BY 1, 2, 3
)
SELECT counts.*,
       CASE WHEN column_type IS NULL THEN 'unknown'
            WHEN value_kind = 'null'
              OR column_type || ' ' || value_kind
                 IN ('VARCHAR string', 'BIGINT integer', 'DOUBLE integer', 'DOUBLE decimal')
            THEN 'ok'
            ELSE 'wrong_type' END AS verdict
FROM counts LEFT JOIN (DESCRIBE bulk_orders) ON column_name = field_name
