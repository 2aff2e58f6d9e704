-- Each element, as doc, of each bulk file that is one complete JSON array.
SELECT file_path, arrived_at, unnest(range(len(docs))) AS element, unnest(docs) AS doc
FROM (SELECT *, json_extract(@json(file_text, ARRAY), '$[*]') AS docs FROM order_files)
