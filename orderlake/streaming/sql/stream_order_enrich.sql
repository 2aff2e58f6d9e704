WITH live AS (SELECT * FROM @live_orders)
SELECT topic, msg_partition, msg_offset, order_id, order_timestamp, total_amount,
       restaurant_name, avg_prep_time_min, cuisine_type, payment_method, is_digital,
       order_status, is_completed, zone_name, city, state, region, cancellation_reason
FROM (WITH bulk_orders AS (SELECT * FROM live) SELECT * FROM @order_enrich)
