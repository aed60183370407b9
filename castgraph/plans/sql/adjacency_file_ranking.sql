-- Ranking after 20 undamped rounds over the links of the adjacency files.
-- Sources get a zero-weight self-link so they stay present with 0.0.
WITH RECURSIVE e AS (SELECT src, dst, weight FROM ({{adjacency_file_links}})),
links AS (
    SELECT src, dst, weight FROM e
    UNION ALL
    SELECT DISTINCT src, src, 0.0 FROM e
),
r(iteration, name, rank) AS (
    SELECT 0, src, 1.0::DOUBLE FROM (SELECT DISTINCT src FROM e)
    UNION ALL
    SELECT r.iteration + 1, l.dst, sum(r.rank * l.weight)
    FROM r JOIN links l ON r.name = l.src
    WHERE r.iteration < 20
    GROUP BY r.iteration, l.dst
)
SELECT row_number() OVER (ORDER BY rank DESC, name ASC) AS pos, name, rank
FROM r WHERE iteration = 20
