SELECT CASE grouping(region, city, zone_id)
           WHEN 0 THEN 'zone' WHEN 1 THEN 'city' WHEN 3 THEN 'region' ELSE 'total'
       END AS rollup_level,
       region, city, zone_id, count(*) AS order_count, count(DISTINCT customer_id) AS customers,
       @total(total_amount) AS revenue
FROM bulk_orders LEFT JOIN map_delivery_zones USING (zone_id)
WHERE order_status_id = 1
GROUP BY ROLLUP (region, city, zone_id)
