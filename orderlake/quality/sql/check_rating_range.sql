SELECT 'FAIL: invalid rating' AS check_result, bad_rows
FROM (SELECT count(*) FILTER (WHERE rating NOT BETWEEN 1 AND 5) AS bad_rows FROM bulk_orders)
WHERE bad_rows > 0
