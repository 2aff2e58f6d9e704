WITH entries AS (SELECT * FROM @lookup_documents),
cells AS (
    SELECT file_name, @bigint(restaurant_id) AS id,
           [@string(restaurant_name) IS NULL, @bigint(cuisine_id) IS NULL,
            @bigint(avg_prep_time_min) IS NULL] AS other_nulls
    FROM entries WHERE file_name = 'map_restaurants.json'
    UNION ALL
    SELECT file_name, @bigint(cuisine_id), [@string(cuisine_type) IS NULL]
    FROM entries WHERE file_name = 'map_cuisines.json'
    UNION ALL
    SELECT file_name, @bigint(payment_method_id),
           [@string(payment_method) IS NULL, @boolean(is_digital) IS NULL]
    FROM entries WHERE file_name = 'map_payment_methods.json'
    UNION ALL
    SELECT file_name, @bigint(order_status_id),
           [@string(order_status) IS NULL, @boolean(is_completed) IS NULL]
    FROM entries WHERE file_name = 'map_order_statuses.json'
    UNION ALL
    SELECT file_name, @bigint(zone_id),
           [@string(zone_name) IS NULL, @string(city) IS NULL, @string(state) IS NULL,
            @string(region) IS NULL]
    FROM entries WHERE file_name = 'map_delivery_zones.json'
    UNION ALL
    SELECT file_name, @bigint(cancellation_reason_id), [@string(cancellation_reason) IS NULL]
    FROM entries WHERE file_name = 'map_cancellation_reasons.json'
),
loaded AS (
    SELECT file_name, count(other_nulls) AS row_count, count(DISTINCT id) AS distinct_ids,
           count(other_nulls) - count(id)
               + CAST(coalesce(sum(list_sum(CAST(other_nulls AS INTEGER[]))), 0) AS BIGINT)
               AS null_values
    FROM lookup_files LEFT JOIN cells USING (file_name)
    WHERE @json(file_text, ARRAY) IS NOT NULL
    GROUP BY file_name
)
SELECT table_name, row_count, distinct_ids, null_values
FROM (VALUES ('map_restaurants'), ('map_cuisines'), ('map_payment_methods'),
             ('map_order_statuses'), ('map_delivery_zones'), ('map_cancellation_reasons')
     ) AS wanted (table_name)
LEFT JOIN loaded ON file_name = table_name || '.json'
