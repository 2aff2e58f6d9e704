WITH cells AS (
    SELECT unnest(json_keys(doc)) AS column_name, unnest(json_extract_string(doc, '$.*')) AS cell,
           unnest(json_type(doc, '$.*')) AS kind
    FROM (SELECT to_json(t) AS doc FROM bulk_orders AS t)
)
SELECT column_name, count(kind) - count(cell) AS null_count,
       count(*) FILTER (WHERE regexp_full_match(cell, ' *')) AS blank_count,
       count(DISTINCT CASE WHEN kind = 'DOUBLE' AND cell = '-0.0' THEN '0.0' ELSE cell END)
           AS distinct_count,
       min(CASE WHEN kind <> 'VARCHAR' THEN TRY_CAST(cell AS DOUBLE) END) AS min_value,
       max(CASE WHEN kind <> 'VARCHAR' THEN TRY_CAST(cell AS DOUBLE) END) AS max_value
FROM (SELECT column_name FROM (DESCRIBE bulk_orders)) LEFT JOIN cells USING (column_name)
GROUP BY 1
