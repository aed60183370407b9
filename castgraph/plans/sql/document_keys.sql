-- Document key of every file name: one final '.txt' or '.TXT' removed.
SELECT DISTINCT file_name, regexp_replace(file_name, '(\.txt|\.TXT)$', '') AS doc
FROM novel_lines
