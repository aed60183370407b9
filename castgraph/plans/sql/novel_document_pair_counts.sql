-- For every ordered pair of different names: the documents mentioning both anywhere.
WITH s AS (SELECT DISTINCT doc, name FROM ({{novel_mentions_by_line}}))
SELECT a.name AS src, b.name AS dst, count(*) AS cnt
FROM s a JOIN s b ON a.doc = b.doc AND a.name <> b.name
GROUP BY a.name, b.name
