SELECT check_result, order_id, CAST(NULL AS BIGINT) AS zone_id, count(*) AS bad_rows
FROM (
    SELECT order_id, unnest([
        CASE WHEN order_id IS NULL THEN 'FAIL: null order_id in fact_orders' END,
        CASE WHEN restaurant_id IS NULL THEN 'FAIL: orphan restaurant_id' END,
        CASE WHEN copies > 1 THEN 'FAIL: duplicate order_id' END,
        CASE WHEN total_amount < 0 THEN 'FAIL: negative total_amount' END,
        CASE WHEN delivery_time_minutes NOT BETWEEN 1 AND 180
             THEN 'FAIL: unreasonable delivery_time' END,
        CASE WHEN rating NOT BETWEEN 1 AND 5 THEN 'FAIL: invalid rating' END]) AS check_result
    FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS copies FROM @order_union)
)
WHERE check_result IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'FAIL: multiple current rows in dim_location', NULL, zone_id, current_count
FROM @check_scd2_current
WHERE current_count > 1
