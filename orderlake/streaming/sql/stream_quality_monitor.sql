SELECT date_trunc('hour', msg_timestamp) AS arrival_hour, count(*) AS message_count,
       count(*) FILTER (WHERE is_malformed) AS malformed,
       count(*) - count(order_id) AS null_order_id,
       count(*) - count(map_restaurants.restaurant_id) AS orphan_restaurant,
       count(*) FILTER (WHERE total_amount < 0) AS negative_total,
       count(*) FILTER (WHERE delivery_time_minutes NOT BETWEEN 1 AND 180) AS delivery_range,
       count(*) FILTER (WHERE rating NOT BETWEEN 1 AND 5) AS rating_range
FROM @live_orders LEFT JOIN map_restaurants USING (restaurant_id)
GROUP BY 1
