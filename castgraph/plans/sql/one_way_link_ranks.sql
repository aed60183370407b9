-- Rank rounds 0, 1, 2 and 20 over the adjacency links kept only from the smaller to the larger name.
WITH RECURSIVE e AS (SELECT src, dst, weight FROM ({{adjacency_file_links}}) WHERE src < dst),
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
SELECT CAST(iteration AS INTEGER) AS iteration, name, rank FROM r WHERE iteration IN (0, 1, 2, 20)
