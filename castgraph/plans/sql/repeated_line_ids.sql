-- Line ids delivered more than once, and whether all their rows are equal.
SELECT line_id, count(*) AS copies,
       count(DISTINCT (file_name, line_no, coalesce(line, chr(0) || 'null'), loaded_at)) = 1 AS same
FROM novel_lines
GROUP BY line_id
HAVING count(*) > 1
