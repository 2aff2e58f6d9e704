SELECT DISTINCT * FROM (SELECT @order_fields FROM @message_documents)
WHERE order_id IS NOT NULL
