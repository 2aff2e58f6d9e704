WITH judged AS (
    SELECT topic, msg_partition, msg_offset,
           CASE WHEN coalesce(order_raw, '') = '' THEN 'empty'
                WHEN doc IS NULL THEN 'malformed'
                WHEN EXISTS (
                    SELECT 1 FROM unnest(json_keys(taken)) AS names (field)
                    WHERE json_type(taken, field) = 'NULL' AND json_type(doc, field) <> 'NULL'
                ) THEN 'wrong_type'
                WHEN order_id IS NULL THEN 'no_order_id'
                WHEN @time(order_timestamp) IS NULL THEN 'bad_time' END AS reason,
           order_raw
    FROM (SELECT *, to_json(fields) AS taken
          FROM @message_documents, LATERAL (SELECT @order_fields) AS fields)
)
SELECT * FROM judged WHERE reason IS NOT NULL
