WITH staged AS MATERIALIZED (
    SELECT order_id, zone_id, delivery_latitude AS y, delivery_longitude AS x,
           y BETWEEN 25 AND 48 AND x BETWEEN -122 AND -73 AS is_located,
           coalesce(zone_id IN (SELECT zone_id FROM map_delivery_zones), false) AS is_listed
    FROM @order_union
), nearest AS (
    SELECT lost.y, lost.x, min({
        'km': 2 * 6371 * asin(sqrt(sin(radians(lost.y - known.y) / 2) ** 2
            + cos(radians(lost.y)) * cos(radians(known.y)) * sin(radians(lost.x - known.x) / 2) ** 2)),
        'zone': known.zone_id}) AS best
    FROM staged lost, staged known
    WHERE lost.is_located AND NOT lost.is_listed AND known.is_located AND known.is_listed
    GROUP BY ALL
)
SELECT order_id, zone_id, y AS delivery_latitude, x AS delivery_longitude,
       best.zone AS recovered_zone_id, best.km AS distance_km
FROM staged LEFT JOIN nearest USING (y, x)
WHERE NOT is_listed
