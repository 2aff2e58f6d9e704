WITH entries AS MATERIALIZED (
    SELECT file_name[5:-6] AS lookup, doc, CASE lookup
        WHEN 'restaurants' THEN @bigint(restaurant_id)
        WHEN 'cuisines' THEN @bigint(cuisine_id)
        WHEN 'payment_methods' THEN @bigint(payment_method_id)
        WHEN 'order_statuses' THEN @bigint(order_status_id)
        WHEN 'delivery_zones' THEN @bigint(zone_id)
        WHEN 'cancellation_reasons' THEN @bigint(cancellation_reason_id) END AS id
    FROM @lookup_documents
), in_use (lookup, doc, id) AS (
    SELECT 'restaurants', to_json(t), restaurant_id FROM map_restaurants t
    UNION ALL SELECT 'cuisines', to_json(t), cuisine_id FROM map_cuisines t
    UNION ALL SELECT 'payment_methods', to_json(t), payment_method_id FROM map_payment_methods t
    UNION ALL SELECT 'order_statuses', to_json(t), order_status_id FROM map_order_statuses t
    UNION ALL SELECT 'delivery_zones', to_json(t), zone_id FROM map_delivery_zones t
    UNION ALL
    SELECT 'cancellation_reasons', to_json(t), cancellation_reason_id FROM map_cancellation_reasons t
), keyed AS (
    SELECT lookup FROM entries GROUP BY 1 HAVING count(DISTINCT id) = count(*)
), cuisines AS (
    SELECT id FROM (FROM entries SEMI JOIN keyed USING (lookup)
                    UNION ALL FROM in_use ANTI JOIN keyed USING (lookup))
    WHERE lookup = 'cuisines'
), admitted AS (
    FROM keyed EXCEPT SELECT lookup FROM entries
    WHERE lookup = 'restaurants' AND (@string(restaurant_name) IS NULL
        OR @bigint(avg_prep_time_min) IS NULL
        OR NOT coalesce(@bigint(cuisine_id) IN (FROM cuisines), false))
), edition AS MATERIALIZED (
    FROM entries SEMI JOIN admitted USING (lookup)
    UNION ALL FROM in_use ANTI JOIN admitted USING (lookup)
), orders AS (
    SELECT * FROM @file_orders WHERE file_path IN (SELECT file_path FROM @validate_batch WHERE passed)
    UNION ALL BY NAME SELECT * FROM bulk_orders
)
SELECT file_path, order_id, total_amount, r.doc ->> 'restaurant_name' AS restaurant_name,
       c.doc ->> 'cuisine_type' AS cuisine_type, p.doc ->> 'payment_method' AS payment_method,
       s.doc ->> 'order_status' AS order_status, z.doc ->> 'zone_name' AS zone_name,
       z.doc ->> 'region' AS region, x.doc ->> 'cancellation_reason' AS cancellation_reason
FROM orders
LEFT JOIN edition r ON r.lookup = 'restaurants' AND r.id = restaurant_id
LEFT JOIN edition c ON c.lookup = 'cuisines' AND c.id = cuisine_id
LEFT JOIN edition p ON p.lookup = 'payment_methods' AND p.id = payment_method_id
LEFT JOIN edition s ON s.lookup = 'order_statuses' AND s.id = order_status_id
LEFT JOIN edition z ON z.lookup = 'delivery_zones' AND z.id = zone_id
LEFT JOIN edition x ON x.lookup = 'cancellation_reasons' AND x.id = cancellation_reason_id
