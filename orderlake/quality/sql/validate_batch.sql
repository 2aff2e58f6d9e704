WITH counts AS (
    SELECT file_path, count(element) AS order_count,
           count(element) - count(order_id) AS null_ids,
           count(order_id) - count(DISTINCT order_id) AS repeated_ids,
           count(element) - count(*) FILTER (WHERE total_amount > 0) AS bad_totals,
           count(*) FILTER (WHERE order_status_id = 2) AS cancelled
    FROM (SELECT file_path FROM order_files WHERE @json(file_text, ARRAY) IS NOT NULL)
    LEFT JOIN @file_orders USING (file_path)
    GROUP BY 1
)
SELECT file_path, order_count, null_ids, repeated_ids, bad_totals, cancelled,
       coalesce(null_ids + repeated_ids + bad_totals = 0
                AND 100 * cancelled > 5 * order_count
                AND 100 * cancelled < 18 * order_count, false) AS passed
FROM order_files LEFT JOIN counts USING (file_path)
