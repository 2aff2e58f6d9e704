SELECT restaurant_id, CAST(@time(order_timestamp) AS DATE) AS order_date, restaurant_name,
       count(*) AS total_orders, @total(total_amount) AS total_revenue,
       @total(tip_amount) AS total_tips
FROM @live_orders LEFT JOIN map_restaurants USING (restaurant_id)
WHERE restaurant_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1, 2, 3
