-- Dictionary name mentions per novel line: at each position the longest name, Latin names not inside Latin words.
WITH RECURSIVE dict AS (
    SELECT DISTINCT regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name
    FROM name_dictionary
),
lens AS (SELECT DISTINCT length(name) AS len FROM dict WHERE length(name) > 0),
lines AS (
    SELECT DISTINCT ON (line_id) line_id,
           regexp_replace(file_name, '(\.txt|\.TXT)$', '') AS doc,
           line_no,
           regexp_replace(line, '\r$', '') AS line
    FROM novel_lines
    WHERE line IS NOT NULL
),
starts AS (
    SELECT line_id, line, unnest(range(1, length(line) + 1)) AS start FROM lines
),
hits AS (
    SELECT s.line_id, s.start, k.len,
           substring(s.line, s.start, 1) AS first_ch,
           substring(s.line, s.start + k.len - 1, 1) AS last_ch,
           CASE WHEN s.start > 1 THEN substring(s.line, s.start - 1, 1) ELSE '' END AS before_ch,
           substring(s.line, s.start + k.len, 1) AS after_ch
    FROM starts s JOIN lens k ON s.start + k.len - 1 <= length(s.line)
    SEMI JOIN dict d ON substring(s.line, s.start, k.len) = d.name
),
allowed AS (
    SELECT line_id, start, len FROM hits
    WHERE NOT (regexp_full_match(first_ch, '\p{L}') AND regexp_full_match(first_ch, '\p{Latin}')
               AND regexp_full_match(before_ch, '\p{L}') AND regexp_full_match(before_ch, '\p{Latin}'))
      AND NOT (regexp_full_match(last_ch, '\p{L}') AND regexp_full_match(last_ch, '\p{Latin}')
               AND regexp_full_match(after_ch, '\p{L}') AND regexp_full_match(after_ch, '\p{Latin}'))
),
best AS (SELECT line_id, start, max(len) AS len FROM allowed GROUP BY line_id, start),
linked AS (
    SELECT b.line_id, b.start, b.len, n.start AS nxt
    FROM best b ASOF LEFT JOIN best n ON n.line_id = b.line_id AND n.start >= b.start + b.len
),
chain(line_id, start, len, nxt, pos) AS (
    SELECT line_id, start, len, nxt, 1 FROM linked
    WHERE (line_id, start) IN (SELECT line_id, min(start) FROM best GROUP BY line_id)
    UNION ALL
    SELECT l.line_id, l.start, l.len, l.nxt, c.pos + 1
    FROM chain c JOIN linked l ON l.line_id = c.line_id AND l.start = c.nxt
)
SELECT c.line_id, ln.doc, ln.line_no, CAST(c.pos AS INTEGER) AS pos,
       substring(ln.line, c.start, c.len) AS name, c.start, c.len
FROM chain c JOIN lines ln ON ln.line_id = c.line_id
