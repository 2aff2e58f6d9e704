SELECT order_status, cancellation_reason, count(*) AS order_count, @percent() AS pct_of_total
FROM bulk_orders
LEFT JOIN map_order_statuses USING (order_status_id)
LEFT JOIN map_cancellation_reasons USING (cancellation_reason_id)
WHERE order_status_id IS NOT NULL
GROUP BY 1, 2
