SELECT DISTINCT payment_method_id, payment_method, is_digital
FROM bulk_orders LEFT JOIN map_payment_methods USING (payment_method_id)
WHERE payment_method_id IS NOT NULL
