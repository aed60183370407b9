-- A stopped rank job resumed from its last complete saved round and finished at round 20.
WITH RECURSIVE s AS (SELECT * FROM ({{saved_state_links}}) WHERE job = 'rank'),
start AS (
    SELECT round AS r FROM ({{saved_round_completeness}}) WHERE job = 'rank' AND resume
),
st AS (SELECT s.* FROM s JOIN start ON s.round = start.r),
e AS (SELECT name AS src, dst, weight FROM st WHERE dst IS NOT NULL),
links AS (
    SELECT src, dst, weight FROM e
    UNION ALL
    SELECT DISTINCT src, src, 0.0 FROM e
),
r(iteration, name, rank) AS (
    SELECT DISTINCT round, name, CAST(state AS DOUBLE) FROM st
    UNION ALL
    SELECT r.iteration + 1, l.dst, sum(r.rank * l.weight)
    FROM r JOIN links l ON r.name = l.src
    WHERE r.iteration < 20
    GROUP BY r.iteration, l.dst
)
SELECT name, rank FROM r WHERE iteration = greatest(20, (SELECT r FROM start))
