WITH today AS (SELECT * FROM @dim_location_initial),
kept AS (
    SELECT past.* REPLACE (
               coalesce(today.effective_from, past.effective_to) AS effective_to,
               past.is_current AND today.zone_id IS NULL AS is_current)
    FROM stored_locations AS past
    LEFT JOIN today
      ON today.zone_id = past.zone_id AND past.is_current
     AND (today.zone_name IS DISTINCT FROM past.zone_name
          OR today.region IS DISTINCT FROM past.region)
)
SELECT * FROM kept
UNION ALL
SELECT * FROM today
WHERE NOT EXISTS (SELECT 1 FROM kept WHERE kept.zone_id = today.zone_id AND kept.is_current)
