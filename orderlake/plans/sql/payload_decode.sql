SELECT *, decode(msg_value) AS order_raw FROM order_messages
