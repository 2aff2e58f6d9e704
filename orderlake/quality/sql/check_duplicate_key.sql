SELECT 'FAIL: duplicate order_id' AS check_result, *
FROM (SELECT order_id, count(*) AS duplicates FROM bulk_orders GROUP BY 1)
WHERE duplicates > 1
ORDER BY order_id NULLS FIRST
LIMIT 5
