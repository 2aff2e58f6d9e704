SELECT 'FAIL: null order_id in fact_orders' AS check_result, bad_rows
FROM (SELECT count(*) - count(order_id) AS bad_rows FROM bulk_orders)
WHERE bad_rows > 0
