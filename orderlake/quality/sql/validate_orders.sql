WITH verdicts AS (
    SELECT list_count([order_id, customer_id, driver_id, customer_name, customer_email,
                       order_timestamp, pickup_timestamp, delivery_timestamp])
               + list_count([restaurant_id, cuisine_id, zone_id, payment_method_id,
                             order_status_id, cancellation_reason_id])
               + list_count([food_cost, delivery_fee, total_amount]) = 17 AS required_fields,
           length(order_id) = 36 AND len(string_split(order_id, '-')) = 5 AS order_id_shape,
           restaurant_id IN (SELECT restaurant_id FROM map_restaurants) AS known_restaurant,
           zone_id IN (SELECT zone_id FROM map_delivery_zones) AS known_zone,
           payment_method_id IN (SELECT payment_method_id FROM map_payment_methods)
               AS known_payment,
           total_amount > 0 AS positive_total,
           food_cost > 0 AS positive_food,
           delivery_fee > 0 AS positive_fee,
           driver_rating BETWEEN 3.5 AND 5 AS driver_rating_range,
           item_count BETWEEN 1 AND 6 AS item_count_range,
           delivery_time_minutes BETWEEN 8 AND 40 AS delivery_minutes_range,
           delivery_latitude BETWEEN 25 AND 48 AS latitude_range,
           delivery_longitude BETWEEN -122 AND -73 AS longitude_range,
           order_status_id IS DISTINCT FROM 2 OR cancellation_reason_id IN (1, 2, 3)
               AS cancelled_has_reason,
           order_status_id IS DISTINCT FROM 1 OR cancellation_reason_id = 4
               AS delivered_has_no_reason
    FROM bulk_orders
),
counts AS (SELECT count(*) - count(nullif(COLUMNS(*), false)) FROM verdicts)
SELECT * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule VALUE bad_rows)
