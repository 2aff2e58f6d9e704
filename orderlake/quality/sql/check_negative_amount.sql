SELECT 'FAIL: negative total_amount' AS check_result, bad_rows
FROM (SELECT count(*) FILTER (WHERE total_amount < 0) AS bad_rows FROM bulk_orders)
WHERE bad_rows > 0
