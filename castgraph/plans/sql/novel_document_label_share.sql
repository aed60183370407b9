-- Per document and final label: distinct mentioned names with that label and their mentions.
WITH m AS (SELECT doc, name, count(*) AS n FROM ({{novel_mentions_by_line}}) GROUP BY doc, name)
SELECT m.doc, l.label, count(*) AS names, sum(m.n) AS mentions
FROM m JOIN ({{novel_labels_10_rounds}}) l ON m.name = l.name
GROUP BY m.doc, l.label
