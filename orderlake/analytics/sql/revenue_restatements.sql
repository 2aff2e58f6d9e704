WITH reports AS MATERIALIZED (
    SELECT order_id, order_status_id, order_timestamp, total_amount,
           msg_timestamp, topic, msg_partition, msg_offset
    FROM (SELECT * FROM @live_orders UNION ALL BY NAME SELECT * FROM bulk_orders)
    WHERE order_id IS NOT NULL
), closings AS (
    SELECT CAST(msg_timestamp AS DATE) AS closed_on FROM reports UNION SELECT NULL
), states AS (
    SELECT *, CAST(@time(order_timestamp) AS DATE) AS order_date
    FROM closings JOIN reports ON msg_timestamp IS NULL OR CAST(msg_timestamp AS DATE) <= closed_on
    QUALIFY row_number() OVER (
        PARTITION BY closed_on, order_id
        ORDER BY msg_timestamp DESC, topic DESC, msg_partition DESC, msg_offset DESC,
                 order_status_id DESC, order_timestamp DESC, total_amount DESC) = 1
        AND order_status_id = 1 AND order_date IS NOT NULL
), figures AS (
    SELECT days.order_date, closings.closed_on, count(order_id) AS order_count,
           coalesce(sum(CAST(total_amount AS DECIMAL(28, 2))), 0) AS amount
    FROM (SELECT DISTINCT order_date FROM states) days CROSS JOIN closings
    LEFT JOIN states ON states.order_date = days.order_date
        AND states.closed_on IS NOT DISTINCT FROM closings.closed_on
    GROUP BY ALL
)
SELECT order_date, closed_on, order_count, CAST(amount AS DOUBLE) AS revenue,
       order_count - lag(order_count, 1, 0) OVER by_closing AS order_change,
       CAST(amount - lag(amount, 1, 0) OVER by_closing AS DOUBLE) AS revenue_change
FROM figures
WINDOW by_closing AS (PARTITION BY order_date ORDER BY closed_on NULLS FIRST)
QUALIFY order_change <> 0 OR revenue_change <> 0
