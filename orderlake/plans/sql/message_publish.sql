SELECT *, 31 AS field_count FROM bulk_orders
