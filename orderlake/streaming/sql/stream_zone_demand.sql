SELECT zone_id, time_bucket(INTERVAL 15 MINUTE, placed_at) AS window_start,
       count(*) AS order_count, CAST(sum(item_count) AS BIGINT) AS item_total,
       count(*) FILTER (WHERE msg_timestamp > placed_at + INTERVAL 3 HOUR) AS late_orders
FROM (SELECT *, @time(order_timestamp) AS placed_at FROM @live_orders)
WHERE zone_id IS NOT NULL AND placed_at IS NOT NULL
GROUP BY 1, 2
