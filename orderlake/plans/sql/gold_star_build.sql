WITH staged AS MATERIALIZED (SELECT * FROM @order_union)
SELECT * FROM (
    WITH bulk_orders AS (SELECT * FROM staged)
    SELECT order_id, customer_id, total_amount, customers.customer_email,
           couriers.driver_name, couriers.driver_rating, wide.restaurant_name,
           kitchens.cuisine_type, payment_method, order_status, zone_name, region
    FROM @order_enrich AS wide
    LEFT JOIN @dim_customer AS customers USING (customer_id)
    LEFT JOIN @dim_driver AS couriers USING (driver_id)
    LEFT JOIN @dim_restaurant AS kitchens USING (restaurant_id)
)
