WITH listings AS (
    SELECT * FROM zone_snapshots
    WHERE zone_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY zone_id, snapshot_at
        ORDER BY zone_name DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
                 region DESC NULLS LAST) = 1
),
openings AS (
    SELECT * FROM listings
    WINDOW editions AS (PARTITION BY zone_id ORDER BY snapshot_at)
    QUALIFY row_number() OVER editions = 1
         OR zone_name IS DISTINCT FROM lag(zone_name) OVER editions
         OR region IS DISTINCT FROM lag(region) OVER editions
)
SELECT zone_id, zone_name, city, state, region, snapshot_at AS effective_from,
       lead(snapshot_at) OVER editions AS effective_to,
       lead(snapshot_at) OVER editions IS NULL AS is_current
FROM openings
WINDOW editions AS (PARTITION BY zone_id ORDER BY snapshot_at)
