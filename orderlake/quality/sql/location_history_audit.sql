WITH spans AS (
    SELECT *, coalesce(effective_to, TIMESTAMP 'infinity') AS ends,
           lead(effective_from) OVER (
               PARTITION BY zone_id ORDER BY effective_from, effective_to NULLS LAST) AS next_start
    FROM stored_locations WHERE zone_id IS NOT NULL
)
SELECT zone_id, count(*) AS version_count,
       count(*) FILTER (WHERE ends < next_start) AS gaps,
       count(*) FILTER (WHERE ends > next_start) AS "overlaps",
       count(*) FILTER (WHERE ends <= effective_from) AS empty_spans,
       count(*) FILTER (WHERE is_current = (effective_to IS NOT NULL)) AS wrong_flags,
       gaps + "overlaps" + empty_spans + wrong_flags = 0
           AND count(*) FILTER (WHERE is_current) = 1 AS is_sound
FROM spans
GROUP BY 1
