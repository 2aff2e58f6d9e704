WITH staged AS MATERIALIZED (
    SELECT *, list_count([customer_name, customer_email, customer_phone]) AS contacts,
           contacts + list_count([delivery_address])
               + list_count([delivery_latitude, delivery_longitude]) AS personal,
           customer_id IS NULL OR NOT coalesce(
               bool_or(@time(order_timestamp) >= '2025-03-18') OVER (PARTITION BY customer_id),
               false) AS lapsed,
           row_number() OVER (
               PARTITION BY customer_id
               ORDER BY @time(order_timestamp) DESC, order_id DESC, customer_name DESC,
                        customer_email DESC, customer_phone DESC) AS age
    FROM @staged_orders
)
SELECT table_name, customer_id, lapsed, count(*) AS row_count,
       CAST(sum(if(table_name = 'dim_customer', contacts, personal)) AS BIGINT) AS values_before,
       if(lapsed, 0, values_before) AS values_after
FROM (
    SELECT *, unnest([if(origin = 'live', 'orders_raw', 'bulk_orders'), 'stg_orders', 'silver_obt',
                      'dim_customer']) AS table_name
    FROM staged
)
WHERE table_name <> 'dim_customer' OR (age = 1 AND customer_id IS NOT NULL)
GROUP BY 1, 2, 3
