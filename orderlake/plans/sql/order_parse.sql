SELECT * EXCLUDE (msg_timestamp) FROM @live_orders
