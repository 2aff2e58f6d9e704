WITH reports AS (
    SELECT order_id,
           list(order_status_id ORDER BY msg_timestamp, topic, msg_partition, msg_offset) AS told,
           min(msg_timestamp) AS first_seen_at, max(msg_timestamp) AS last_seen_at
    FROM @live_orders
    WHERE order_id IS NOT NULL AND order_status_id IS NOT NULL
    GROUP BY 1
)
SELECT order_id, told[1] AS first_status_id, told[-1] AS last_status_id,
       first_seen_at, last_seen_at, len(told) AS message_count
FROM reports
WHERE told[1] <> told[-1]
