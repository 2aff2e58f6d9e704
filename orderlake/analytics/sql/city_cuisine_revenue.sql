SELECT city, cuisine_type, count(*) AS orders, @total(total_amount) AS revenue,
       @mean(rating, 2) AS avg_rating
FROM bulk_orders
JOIN stored_locations USING (zone_id)
JOIN @dim_restaurant USING (restaurant_id)
WHERE is_current AND order_status_id = 1
GROUP BY 1, 2
