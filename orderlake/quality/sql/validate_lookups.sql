WITH entries AS (SELECT * FROM @lookup_documents),
kitchens AS (
    SELECT @bigint(restaurant_id) AS id, @string(restaurant_name) AS title,
           @bigint(cuisine_id) AS cuisine, @bigint(avg_prep_time_min) AS prep
    FROM entries WHERE file_name = 'map_restaurants.json'
)
SELECT 'size_' || lookup AS rule, abs(count(file_name) - expected) AS bad_rows
FROM (VALUES ('restaurants', 240), ('cuisines', 6), ('payment_methods', 4), ('order_statuses', 3),
             ('delivery_zones', 60), ('cancellation_reasons', 4)) AS sizes (lookup, expected)
LEFT JOIN entries ON file_name = 'map_' || lookup || '.json'
GROUP BY lookup, expected
UNION ALL
SELECT 'restaurant_fields', count(*) FROM kitchens
WHERE id IS NULL OR title IS NULL OR cuisine IS NULL OR prep IS NULL
UNION ALL
SELECT 'unique_restaurant_id', count(id) - count(DISTINCT id) FROM kitchens
UNION ALL
SELECT 'unique_zone_id', count(@bigint(zone_id)) - count(DISTINCT @bigint(zone_id))
FROM entries WHERE file_name = 'map_delivery_zones.json'
UNION ALL
SELECT 'known_cuisine', count(*) FROM kitchens
WHERE NOT EXISTS (
    SELECT 1 FROM entries WHERE file_name = 'map_cuisines.json' AND @bigint(cuisine_id) = cuisine)
