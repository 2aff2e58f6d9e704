WITH staged AS MATERIALIZED (SELECT * FROM @order_union)
SELECT * FROM (
    WITH bulk_orders AS (SELECT * FROM staged)
    SELECT * FROM @check_null_key
    UNION ALL SELECT * FROM @check_negative_amount
    UNION ALL SELECT * FROM @check_delivery_range
    UNION ALL SELECT * FROM @check_rating_range
    UNION ALL SELECT 'FAIL: orphan restaurant_id', count(*) - count(restaurant_id) FROM staged
    UNION ALL
    SELECT 'FAIL: duplicate order_id', count(*) FILTER (WHERE n > 1)
    FROM (SELECT count(*) AS n FROM staged GROUP BY order_id)
    UNION ALL
    SELECT 'FAIL: multiple current rows in dim_location', count(*) FILTER (WHERE current_count > 1)
    FROM @check_scd2_current
)
WHERE bad_rows > 0
