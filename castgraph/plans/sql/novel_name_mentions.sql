-- Every dictionary name mention in the novels, with its 1-based place in the line.
SELECT doc, line_no, pos, name FROM ({{novel_mentions_by_line}})
