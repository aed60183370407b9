-- Per document: lines with a mention, mentions and distinct names mentioned.
WITH m AS ({{novel_mentions_by_line}})
SELECT doc, count(DISTINCT line_no) AS lines_with_names, count(*) AS mentions,
       count(DISTINCT name) AS distinct_names
FROM m GROUP BY doc
