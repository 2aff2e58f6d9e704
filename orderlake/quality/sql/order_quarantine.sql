SELECT * FROM (
    SELECT *, concat_ws(',',
        CASE WHEN order_id IS NULL THEN 'null_order_id' END,
        CASE WHEN restaurant_id IS NULL
               OR restaurant_id NOT IN (SELECT restaurant_id FROM map_restaurants)
             THEN 'orphan_restaurant' END,
        CASE WHEN total_amount < 0 THEN 'negative_total' END,
        CASE WHEN delivery_time_minutes NOT BETWEEN 1 AND 180 THEN 'delivery_range' END,
        CASE WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_range' END) AS faults
    FROM @staged_orders
)
WHERE faults <> ''
