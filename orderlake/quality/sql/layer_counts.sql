SELECT 'Bronze bulk_orders' AS layer, count(*) AS row_count FROM bulk_orders
UNION ALL
SELECT unnest(['Silver stg_orders', 'Silver silver_obt', 'Gold fact_orders']),
       (SELECT count(*) FROM bulk_orders) + (SELECT count(*) FROM order_messages)
