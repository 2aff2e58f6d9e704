WITH taken AS (
    SELECT *, CASE WHEN arrived_at < TIMESTAMP '2025-03-24' THEN 1 ELSE 2 END AS taken_in
    FROM (SELECT true AS is_live, msg_timestamp AS arrived_at, customer_id, driver_id, zone_id
          FROM @live_orders
          UNION ALL
          SELECT false, arrived_at, customer_id, driver_id, zone_id FROM @file_orders)
)
SELECT run_number,
       count(*) FILTER (WHERE taken_in = run_number AND is_live) AS new_messages,
       count(*) FILTER (WHERE taken_in = run_number AND NOT is_live) AS new_file_orders,
       count(taken_in) AS staged_rows,
       count(taken_in) AS fact_rows,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT driver_id) AS drivers,
       count(DISTINCT zone_id) AS location_versions
FROM (VALUES (1), (2), (3)) AS runs (run_number)
LEFT JOIN taken ON taken_in <= run_number
GROUP BY run_number
