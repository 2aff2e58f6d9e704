SELECT zone_id, count(*) FILTER (WHERE is_current) AS current_count
FROM stored_locations
GROUP BY 1
HAVING current_count <> 1
