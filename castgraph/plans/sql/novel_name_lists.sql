-- Per line with a mention: the names in text order, repeats kept.
SELECT doc, line_no, list(name ORDER BY pos) AS names
FROM ({{novel_mentions_by_line}})
GROUP BY line_id, doc, line_no
