-- Rows and total rank of every round 0 to 20 of the novel graph.
SELECT iteration, count(*) AS names, sum(rank) AS total
FROM ({{novel_rank_rounds}})
GROUP BY iteration
