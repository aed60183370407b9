-- For every ordered pair of different names: the lines (distinct line ids) mentioning both.
WITH s AS (SELECT DISTINCT line_id, name FROM ({{novel_mentions_by_line}}))
SELECT a.name AS src, b.name AS dst, count(*) AS cnt
FROM s a JOIN s b ON a.line_id = b.line_id AND a.name <> b.name
GROUP BY a.name, b.name
