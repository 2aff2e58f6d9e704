WITH newest AS (
    SELECT * FROM @live_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY msg_timestamp DESC, topic DESC, msg_partition DESC, msg_offset DESC) = 1
),
history AS (
    SELECT DISTINCT ON (order_id) * FROM @fact_orders
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM newest)
    ORDER BY ALL DESC NULLS LAST
)
SELECT *, 'bulk' AS origin FROM history
UNION ALL
SELECT *, 'live' FROM (WITH bulk_orders AS (SELECT * FROM newest) SELECT * FROM @fact_orders)
