SELECT DISTINCT order_status_id, order_status, is_completed, cancellation_reason
FROM bulk_orders
LEFT JOIN map_order_statuses USING (order_status_id)
LEFT JOIN map_cancellation_reasons USING (cancellation_reason_id)
WHERE order_status_id IS NOT NULL
