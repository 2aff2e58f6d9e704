SELECT @order_fields FROM @file_documents
