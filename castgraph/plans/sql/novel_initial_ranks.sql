-- Round 0 of the rank job: every edge source of the novel graph at 1.0.
SELECT DISTINCT CAST(0 AS INTEGER) AS iteration, src AS name, 1.0::DOUBLE AS rank
FROM ({{novel_edge_weights}})
