-- Undamped weighted rank of the novel graph for rounds 0 to 20.
-- Every edge source also gets a zero-weight link to itself, so it stays
-- present with 0.0 when nothing arrives; a target appears from round 1.
WITH RECURSIVE e AS (SELECT src, dst, weight FROM ({{novel_edge_weights}})),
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
SELECT CAST(iteration AS INTEGER) AS iteration, name, rank FROM r
