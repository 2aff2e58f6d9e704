WITH latest AS (
    SELECT restaurant_id, cuisine_id
    FROM @timed_orders
    WHERE restaurant_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY restaurant_id
        ORDER BY placed_at DESC NULLS LAST, order_id DESC NULLS LAST,
                 cuisine_id DESC NULLS LAST) = 1
)
SELECT restaurant_id, restaurant_name, latest.cuisine_id, cuisine_type, avg_prep_time_min
FROM latest
LEFT JOIN map_cuisines USING (cuisine_id)
LEFT JOIN map_restaurants USING (restaurant_id)
