WITH versions AS (
    SELECT DISTINCT ON (zone_id, effective_from) * FROM stored_locations
    WHERE zone_id IS NOT NULL
    ORDER BY is_current DESC, effective_to DESC NULLS LAST, zone_name DESC NULLS LAST,
             city DESC NULLS LAST, state DESC NULLS LAST, region DESC NULLS LAST
),
chained AS (
    SELECT zone_id, zone_name, city, state, region, effective_from,
           coalesce(
               (SELECT min(later.effective_from) FROM versions AS later
                WHERE later.zone_id = own.zone_id AND later.effective_from > own.effective_from),
               CASE WHEN NOT is_current AND effective_to > effective_from THEN effective_to END
           ) AS effective_to
    FROM versions AS own
)
SELECT *, effective_to IS NULL AS is_current FROM chained
