SELECT CAST(hour(placed_at) AS INTEGER) AS order_hour, count(*) AS order_count,
       @mean(total_amount, 2) AS avg_order_value,
       @mean(delivery_time_minutes, 1) AS avg_delivery_min
FROM @timed_orders
GROUP BY 1
