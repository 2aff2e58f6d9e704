SELECT * EXCLUDE (origin) FROM @staged_orders
