-- Per source of the novel graph: how far its rounded weights sum from one.
SELECT src, count(*) AS degree, sum(w5) AS w5_sum, sum(w5) - 100000 AS off,
       abs(sum(w5) - 100000) <= count(*) / 2.0 AS ok
FROM ({{novel_edge_weights}}) GROUP BY src
