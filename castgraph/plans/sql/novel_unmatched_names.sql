-- Cleaned dictionary names without a mention; shadowed when the name does occur as plain text,
-- and each time inside a longer mention or a Latin word.
WITH m AS MATERIALIZED ({{novel_mentions_by_line}}),
d AS ({{cleaned_dictionary}}),
lines AS (SELECT DISTINCT line_id, regexp_replace(line, '\r$', '') AS line FROM novel_lines WHERE line IS NOT NULL),
missing AS (SELECT name, length(name) AS k FROM d WHERE name NOT IN (SELECT name FROM m)),
places AS (
    SELECT name, k, line_id, line, unnest(range(1, length(line) - k + 2)) AS i
    FROM missing JOIN lines ON contains(line, name)
),
found AS (
    SELECT name, k, line_id, i, line,
           regexp_matches(substring(line, greatest(i - 1, 1), CASE WHEN i > 1 THEN 2 ELSE 0 END), '^\p{Latin}{2}$')
           OR regexp_matches(substring(line, i + k - 1, 2), '^\p{Latin}{2}$') AS in_word
    FROM places WHERE substring(line, i, k) = name
),
judged AS (
    SELECT f.name, f.in_word OR EXISTS (
        SELECT 1 FROM m WHERE m.line_id = f.line_id AND m.start <= f.i AND m.start + m.len >= f.i + f.k) AS covered
    FROM found f
)
SELECT missing.name, coalesce(bool_and(covered), false) AS shadowed
FROM missing LEFT JOIN judged ON judged.name = missing.name
GROUP BY missing.name
