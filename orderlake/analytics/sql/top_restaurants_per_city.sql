WITH takings AS (
    SELECT CAST(date_trunc('week', placed_at) AS DATE) AS week_start, state, city, restaurant_id,
           count(*) AS order_count, @total(total_amount) AS revenue
    FROM @timed_orders JOIN map_delivery_zones USING (zone_id)
    WHERE order_status_id = 1 AND placed_at IS NOT NULL AND restaurant_id IS NOT NULL
      AND total_amount IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT week_start, state, city,
       CAST(row_number() OVER (PARTITION BY week_start, state, city
                               ORDER BY revenue DESC, restaurant_id) AS INTEGER) AS city_rank,
       restaurant_id, restaurant_name, order_count, revenue
FROM takings LEFT JOIN map_restaurants USING (restaurant_id)
QUALIFY city_rank <= 3
