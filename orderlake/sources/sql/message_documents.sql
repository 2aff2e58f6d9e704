-- Each message with its text, and as doc its payload if that is one JSON object.
SELECT *, @json(order_raw, OBJECT) AS doc
FROM (SELECT *, decode(msg_value) AS order_raw FROM order_messages)
