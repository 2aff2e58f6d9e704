WITH exported AS (
    SELECT 'bulk_orders' AS source_name, to_json(t) AS doc FROM bulk_orders AS t
    UNION ALL SELECT 'map_restaurants', to_json(t) FROM map_restaurants AS t
    UNION ALL SELECT 'map_cuisines', to_json(t) FROM map_cuisines AS t
    UNION ALL SELECT 'map_payment_methods', to_json(t) FROM map_payment_methods AS t
    UNION ALL SELECT 'map_order_statuses', to_json(t) FROM map_order_statuses AS t
    UNION ALL SELECT 'map_delivery_zones', to_json(t) FROM map_delivery_zones AS t
    UNION ALL SELECT 'map_cancellation_reasons', to_json(t) FROM map_cancellation_reasons AS t
    UNION ALL
    SELECT unnest(['bulk_orders', 'map_restaurants', 'map_cuisines', 'map_payment_methods',
                   'map_order_statuses', 'map_delivery_zones', 'map_cancellation_reasons']), NULL
)
SELECT source_name, count(doc) AS row_count, count(DISTINCT doc) AS distinct_rows,
       CAST(coalesce(sum(len(cells) - list_count(cells)), 0) AS BIGINT) AS null_values
FROM (SELECT *, json_extract_string(doc, '$.*') AS cells FROM exported)
GROUP BY source_name
