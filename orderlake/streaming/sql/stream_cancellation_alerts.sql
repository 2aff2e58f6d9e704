SELECT state, city, time_bucket(INTERVAL 15 MINUTE, placed_at) - to_minutes(back) AS window_start,
       count(*) AS order_count, count(*) FILTER (WHERE order_status_id = 2) AS cancelled,
       cancelled >= 3 AND 100 * cancelled >= 18 * order_count AS is_alert
FROM (SELECT zone_id, order_status_id, @time(order_timestamp) AS placed_at,
             unnest([0, 15, 30, 45]) AS back
      FROM @live_orders)
JOIN map_delivery_zones USING (zone_id)
WHERE placed_at IS NOT NULL
GROUP BY 1, 2, 3
