-- Per vertex of the novel graph: distinct neighbours, total count and largest count.
SELECT src AS name, count(DISTINCT dst) AS degree, sum(cnt) AS total, max(cnt) AS max_cnt
FROM ({{novel_edge_weights}}) GROUP BY src
