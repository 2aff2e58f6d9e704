-- Each element, as doc, of each lookup file that is one complete JSON array.
SELECT file_name, unnest(range(len(docs))) AS element, unnest(docs) AS doc
FROM (SELECT *, json_extract(@json(file_text, ARRAY), '$[*]') AS docs FROM lookup_files)
