WITH wide AS MATERIALIZED (SELECT * FROM @silver_obt_build)
SELECT 'dim_customer' AS dim_table, count(DISTINCT customer_id) AS row_count FROM wide
UNION ALL SELECT 'dim_driver', count(DISTINCT driver_id) FROM wide
UNION ALL SELECT 'dim_restaurant', count(DISTINCT restaurant_id) FROM wide
UNION ALL SELECT 'dim_payment', count(DISTINCT payment_method_id) FROM wide
UNION ALL
SELECT 'dim_order_status', count(order_status_id)
FROM (SELECT DISTINCT order_status_id, cancellation_reason FROM wide)
UNION ALL SELECT 'dim_location', count(*) FROM stored_locations
