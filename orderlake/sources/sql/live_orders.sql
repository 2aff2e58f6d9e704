-- Each message's place in the topic, its arrival time and its decoded order.
SELECT topic, msg_partition, msg_offset, msg_timestamp, @order_fields, doc IS NULL AS is_malformed
FROM @message_documents
