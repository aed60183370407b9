-- A stopped label job resumed from its last complete saved round and finished at round 10.
-- Names without out-edges get a self-link of weight -1, their only vote, so they keep their label.
WITH RECURSIVE s AS (SELECT * FROM ({{saved_state_links}}) WHERE job = 'label'),
start AS (
    SELECT round AS r FROM ({{saved_round_completeness}}) WHERE job = 'label' AND resume
),
st AS (SELECT s.* FROM s JOIN start ON s.round = start.r),
e AS (
    SELECT name AS src, dst, CAST(round(weight * 100000) AS BIGINT) AS w5
    FROM st WHERE dst IS NOT NULL
),
v AS (SELECT name FROM st UNION SELECT dst FROM e),
links AS (
    SELECT src, dst, w5 FROM e
    UNION ALL
    SELECT name, name, -1 FROM v WHERE name NOT IN (SELECT src FROM e)
),
l(iteration, name, label) AS (
    SELECT DISTINCT round, name, state FROM st
    UNION ALL
    SELECT iteration, name, label FROM (
        SELECT l.iteration + 1 AS iteration, k.src AS name, l.label,
               row_number() OVER (PARTITION BY k.src ORDER BY sum(k.w5) DESC, l.label ASC) AS rn
        FROM l JOIN links k ON l.name = k.dst
        WHERE l.iteration < 10
        GROUP BY l.iteration, k.src, l.label
    ) WHERE rn = 1
)
SELECT name, label FROM l WHERE iteration = greatest(10, (SELECT r FROM start))
