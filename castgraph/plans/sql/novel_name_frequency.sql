-- Mentions, lines and documents of every cleaned dictionary name, zero when never mentioned.
WITH m AS ({{novel_mentions_by_line}}),
d AS ({{cleaned_dictionary}}),
f AS (
    SELECT name, count(*) AS mentions, count(DISTINCT (doc, line_no)) AS lines,
           count(DISTINCT doc) AS docs
    FROM m GROUP BY name
)
SELECT d.name, coalesce(f.mentions, 0) AS mentions, coalesce(f.lines, 0) AS lines,
       coalesce(f.docs, 0) AS docs
FROM d LEFT JOIN f ON d.name = f.name
