SELECT 'FAIL: unreasonable delivery_time' AS check_result, bad_rows
FROM (SELECT count(*) FILTER (WHERE delivery_time_minutes NOT BETWEEN 1 AND 180) AS bad_rows
      FROM bulk_orders)
WHERE bad_rows > 0
