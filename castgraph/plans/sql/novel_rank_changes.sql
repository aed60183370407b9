-- Per round 1 to 20 of the novel rank job: summed and largest absolute change of a name's rank (missing = 0).
WITH h AS ({{novel_rank_rounds}}),
a AS (SELECT iteration, name, rank FROM h WHERE iteration >= 1),
b AS (SELECT iteration + 1 AS iteration, name, rank FROM h WHERE iteration < 20),
d AS (
    SELECT coalesce(a.iteration, b.iteration) AS iteration,
           abs(coalesce(a.rank, 0.0) - coalesce(b.rank, 0.0)) AS change
    FROM a FULL JOIN b ON a.iteration = b.iteration AND a.name = b.name
)
SELECT CAST(iteration AS INTEGER) AS iteration, sum(change) AS l1_change, max(change) AS max_change
FROM d GROUP BY iteration
