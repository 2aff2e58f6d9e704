WITH uses AS (
    SELECT 'restaurant_id' AS key_column, restaurant_id AS id,
           id IN (SELECT restaurant_id FROM map_restaurants) AS listed, 1 AS used FROM bulk_orders
    UNION ALL
    SELECT 'cuisine_id', cuisine_id, cuisine_id IN (SELECT cuisine_id FROM map_cuisines), 1
    FROM bulk_orders
    UNION ALL
    SELECT 'payment_method_id', payment_method_id,
           payment_method_id IN (SELECT payment_method_id FROM map_payment_methods), 1
    FROM bulk_orders
    UNION ALL
    SELECT 'order_status_id', order_status_id,
           order_status_id IN (SELECT order_status_id FROM map_order_statuses), 1
    FROM bulk_orders
    UNION ALL
    SELECT 'zone_id', zone_id, zone_id IN (SELECT zone_id FROM map_delivery_zones), 1
    FROM bulk_orders
    UNION ALL
    SELECT 'cancellation_reason_id', cancellation_reason_id,
           cancellation_reason_id IN (SELECT cancellation_reason_id FROM map_cancellation_reasons),
           1
    FROM bulk_orders
    UNION ALL
    SELECT unnest(['restaurant_id', 'cuisine_id', 'payment_method_id', 'order_status_id',
                   'zone_id', 'cancellation_reason_id']), NULL, NULL, NULL
)
SELECT key_column, count(used) - count(id) AS null_rows,
       count(id) FILTER (WHERE NOT listed) AS unlisted_rows,
       count(DISTINCT id) FILTER (WHERE NOT listed) AS unlisted_ids,
       null_rows + unlisted_rows AS bad_rows
FROM uses
GROUP BY 1
