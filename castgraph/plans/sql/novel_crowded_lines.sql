-- Lines naming more than 50 different names: k names give k * (k - 1) ordered pairs.
WITH m AS ({{novel_mentions_by_line}}),
k AS (SELECT line_id, doc, line_no, count(DISTINCT name) AS k FROM m GROUP BY line_id, doc, line_no),
t AS (SELECT DISTINCT ON (line_id) line_id, length(regexp_replace(line, '\r$', '')) AS chars
      FROM novel_lines WHERE line IS NOT NULL)
SELECT k.doc, k.line_no, k.k, k.k * (k.k - 1) AS pairs, t.chars
FROM k JOIN t ON k.line_id = t.line_id
WHERE k.k > 50
