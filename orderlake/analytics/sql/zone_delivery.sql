SELECT zone_name, city, region, count(*) AS total_orders,
       @mean(delivery_time_minutes, 1) AS avg_delivery_min,
       @mean(prep_time_minutes, 1) AS avg_prep_min,
       @mean(rating, 2) AS avg_rating
FROM bulk_orders JOIN stored_locations USING (zone_id)
WHERE is_current AND rating IS NOT NULL
GROUP BY 1, 2, 3
