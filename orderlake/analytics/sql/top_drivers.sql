SELECT couriers.driver_name, couriers.driver_rating, count(*) AS deliveries,
       @mean(delivery_time_minutes, 1) AS avg_delivery_min,
       @mean(tip_amount, 2) AS avg_tip_received
FROM bulk_orders JOIN @dim_driver AS couriers USING (driver_id)
WHERE order_status_id = 1
GROUP BY 1, 2
HAVING deliveries >= 3
ORDER BY 2 DESC NULLS LAST, 5 DESC NULLS LAST, 1 NULLS LAST
LIMIT 10
