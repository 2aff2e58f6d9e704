WITH entries AS (SELECT * FROM @lookup_documents),
usable AS (SELECT file_name FROM lookup_files WHERE @json(file_text, ARRAY) IS NOT NULL),
kitchens AS (
    SELECT @bigint(restaurant_id) AS id, @string(restaurant_name) AS restaurant_name,
           @bigint(avg_prep_time_min) AS avg_prep_time_min
    FROM entries WHERE file_name = 'map_restaurants.json'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY element DESC) = 1
    UNION ALL
    SELECT restaurant_id, restaurant_name, avg_prep_time_min FROM map_restaurants
    WHERE 'map_restaurants.json' NOT IN (SELECT * FROM usable)
),
zones AS (
    SELECT @bigint(zone_id) AS id, @string(zone_name) AS zone_name, @string(city) AS city,
           @string(state) AS state, @string(region) AS region
    FROM entries WHERE file_name = 'map_delivery_zones.json'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY element DESC) = 1
    UNION ALL
    SELECT * FROM map_delivery_zones
    WHERE 'map_delivery_zones.json' NOT IN (SELECT * FROM usable)
)
SELECT * FROM (
    SELECT order_id, restaurant_id, zone_id, kitchens.* EXCLUDE (id), zones.* EXCLUDE (id),
           kitchens.restaurant_name IS DISTINCT FROM wide.restaurant_name
               OR kitchens.avg_prep_time_min IS DISTINCT FROM wide.avg_prep_time_min
               AS restaurant_changed,
           [zones.zone_name, zones.city, zones.state, zones.region]
               IS DISTINCT FROM [wide.zone_name, wide.city, wide.state, wide.region] AS zone_changed
    FROM @order_enrich AS wide
    LEFT JOIN kitchens ON kitchens.id = restaurant_id
    LEFT JOIN zones ON zones.id = zone_id
)
WHERE restaurant_changed OR zone_changed
