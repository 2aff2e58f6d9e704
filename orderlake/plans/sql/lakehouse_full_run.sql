WITH wide AS MATERIALIZED (SELECT * FROM @silver_obt_build)
SELECT 'bulk_orders' AS table_name, count(*) AS row_count, @total(total_amount) AS total_revenue
FROM bulk_orders
UNION ALL SELECT 'orders_raw', count(*), NULL FROM order_messages
UNION ALL
SELECT unnest(['stg_orders', 'silver_obt', 'fact_orders']), *
FROM (SELECT count(*), @total(total_amount) FROM wide)
UNION ALL SELECT 'dim_location', count(DISTINCT zone_id), NULL FROM wide
UNION ALL SELECT *, NULL FROM @dimension_counts WHERE dim_table <> 'dim_location'
