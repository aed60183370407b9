-- Votes of the first label round: each neighbour still holds its own name, so a vote is one edge.
WITH e AS ({{novel_edge_weights}})
SELECT src AS name, dst AS label, sum(w5) AS score FROM e GROUP BY src, dst
