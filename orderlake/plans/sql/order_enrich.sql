SELECT bulk_orders.*, restaurant_name, avg_prep_time_min, cuisine_type, payment_method, is_digital,
       order_status, is_completed, zone_name, city, state, region, cancellation_reason
FROM bulk_orders
LEFT JOIN (SELECT * EXCLUDE (cuisine_id) FROM map_restaurants) USING (restaurant_id)
LEFT JOIN map_cuisines USING (cuisine_id)
LEFT JOIN map_payment_methods USING (payment_method_id)
LEFT JOIN map_order_statuses USING (order_status_id)
LEFT JOIN map_delivery_zones USING (zone_id)
LEFT JOIN map_cancellation_reasons USING (cancellation_reason_id)
