WITH added AS (
    SELECT * FROM @file_orders AS late
    WHERE order_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM bulk_orders WHERE bulk_orders.order_id = late.order_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, file_path, element) = 1
)
SELECT CAST(@time(order_timestamp) AS DATE) AS order_date,
       count(*) FILTER (WHERE NOT is_new) AS rows_before,
       count(*) FILTER (WHERE is_new) AS rows_added,
       @total(total_amount) AS total_revenue
FROM (SELECT order_timestamp, total_amount, false AS is_new FROM bulk_orders
      UNION ALL
      SELECT order_timestamp, total_amount, true FROM added)
GROUP BY 1
