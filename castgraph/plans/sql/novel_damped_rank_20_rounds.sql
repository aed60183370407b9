-- Weighted rank of the novel graph after 20 rounds with damping 0.85: 0.15 + 0.85 * arriving.
WITH RECURSIVE e AS (SELECT src, dst, weight FROM ({{novel_edge_weights}})),
links AS (
    SELECT src, dst, weight FROM e
    UNION ALL
    SELECT DISTINCT src, src, 0.0 FROM e
),
r(iteration, name, rank) AS (
    SELECT 0, src, 1.0::DOUBLE FROM (SELECT DISTINCT src FROM e)
    UNION ALL
    SELECT r.iteration + 1, l.dst, 0.15 + 0.85 * sum(r.rank * l.weight)
    FROM r JOIN links l ON r.name = l.src
    WHERE r.iteration < 20
    GROUP BY r.iteration, l.dst
)
SELECT name, rank FROM r WHERE iteration = 20
