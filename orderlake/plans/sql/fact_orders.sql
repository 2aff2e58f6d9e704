SELECT order_id, customer_id, driver_id, restaurant_id, payment_method_id, order_status_id, zone_id,
       order_timestamp, pickup_timestamp, delivery_timestamp, item_count, food_cost, delivery_fee,
       tax_amount, discount, tip_amount, total_amount, prep_time_minutes, delivery_time_minutes,
       rating
FROM bulk_orders
