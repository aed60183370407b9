-- Per job and saved round: names, whether the round holds exactly the names of round 0,
-- the rank total, and which complete round is the last (where a restart resumes).
WITH p AS ({{saved_round_states}}),
names AS (SELECT DISTINCT job, round, name FROM p),
r0 AS (SELECT job, name FROM names WHERE round = 0),
n0 AS (SELECT job, count(*) AS n0 FROM r0 GROUP BY job),
per AS (
    SELECT n.job, n.round, count(*) AS names, count(r0.name) AS matched
    FROM names n LEFT JOIN r0 ON n.job = r0.job AND n.name = r0.name
    GROUP BY n.job, n.round
),
tot AS (SELECT job, round, sum(rank) AS rank_total FROM p GROUP BY job, round),
s AS (
    SELECT per.job, per.round, per.names,
           coalesce(per.names = n0.n0 AND per.matched = n0.n0, false) AS complete
    FROM per LEFT JOIN n0 ON per.job = n0.job
),
last AS (SELECT job, max(round) AS last FROM s WHERE complete GROUP BY job)
SELECT s.job, s.round, s.names, s.complete,
       CASE WHEN s.job = 'rank' THEN tot.rank_total END AS rank_total,
       coalesce(s.round = last.last, false) AS resume
FROM s JOIN tot ON s.job = tot.job AND s.round = tot.round
LEFT JOIN last ON s.job = last.job
