-- Communities after 10 synchronous label rounds over the links of the adjacency files.
-- A vertex without out-edges gets a self-link of weight -1, its only vote, so it keeps its label.
WITH RECURSIVE e AS (SELECT src, dst, w5 FROM ({{adjacency_file_links}})),
v AS (SELECT src AS name FROM e UNION SELECT dst FROM e),
links AS (
    SELECT src, dst, w5 FROM e
    UNION ALL
    SELECT name, name, -1 FROM v WHERE name NOT IN (SELECT src FROM e)
),
l(iteration, name, label) AS (
    SELECT 0, name, name FROM v
    UNION ALL
    SELECT iteration, name, label FROM (
        SELECT l.iteration + 1 AS iteration, k.src AS name, l.label,
               row_number() OVER (PARTITION BY k.src ORDER BY sum(k.w5) DESC, l.label ASC) AS rn
        FROM l JOIN links k ON l.name = k.dst
        WHERE l.iteration < 10
        GROUP BY l.iteration, k.src, l.label
    ) WHERE rn = 1
)
SELECT label, count(*) AS size, string_agg(name, ',' ORDER BY name) AS members
FROM l WHERE iteration = 10 GROUP BY label
