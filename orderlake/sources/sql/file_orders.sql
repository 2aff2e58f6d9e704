-- The decoded orders of the bulk files, each with where it came from.
SELECT file_path, arrived_at, element, @order_fields FROM @file_documents
