-- Every live and bulk order, with its origin.
SELECT @order_fields, 'live' AS origin FROM @message_documents
UNION ALL
SELECT *, 'bulk' FROM bulk_orders
