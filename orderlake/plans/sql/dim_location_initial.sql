SELECT DISTINCT zone_id, zone_name, city, state, region,
       TIMESTAMP '2025-04-01 00:00:00' AS effective_from,
       CAST(NULL AS TIMESTAMP) AS effective_to,
       true AS is_current
FROM bulk_orders LEFT JOIN map_delivery_zones USING (zone_id)
WHERE zone_id IS NOT NULL
