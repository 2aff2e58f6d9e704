WITH staged AS (SELECT * FROM @staged_orders WHERE order_id IS NOT NULL),
forms AS (
    SELECT order_id, count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (origin) FROM staged) GROUP BY 1
)
SELECT order_id, count(*) FILTER (WHERE origin = 'bulk') AS bulk_rows,
       count(*) FILTER (WHERE origin = 'live') AS live_rows, versions,
       CASE WHEN live_rows = 0 THEN 'bulk_only' WHEN bulk_rows = 0 THEN 'live_only'
            WHEN versions = 1 THEN 'same' ELSE 'different' END AS verdict
FROM staged JOIN forms USING (order_id)
GROUP BY order_id, versions
