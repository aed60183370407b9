-- One typed line per line id: document key, line number, text without a final carriage return.
SELECT DISTINCT ON (line_id)
       line_id,
       regexp_replace(file_name, '(\.txt|\.TXT)$', '') AS doc,
       line_no,
       regexp_replace(line, '\r$', '') AS line
FROM novel_lines
WHERE line IS NOT NULL
