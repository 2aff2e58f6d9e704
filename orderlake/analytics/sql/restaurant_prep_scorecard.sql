SELECT restaurant_id, restaurant_name, avg_prep_time_min,
       count(cancelled) AS order_count, avg(cancelled) AS cancel_rate,
       count(prep) AS timed_orders, avg(prep) AS mean_prep_min,
       avg(CAST(prep > avg_prep_time_min AS INTEGER)) AS overrun_rate
FROM map_restaurants
LEFT JOIN (
    SELECT restaurant_id, CASE WHEN order_status_id = 2 THEN 1 ELSE 0 END AS cancelled,
           CASE WHEN order_status_id = 1 AND prep_time_minutes > 0
                THEN prep_time_minutes END AS prep
    FROM bulk_orders
) USING (restaurant_id)
GROUP BY 1, 2, 3
