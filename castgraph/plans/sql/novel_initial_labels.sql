-- Round 0 of the label job: every vertex of the novel graph labelled by itself.
WITH e AS ({{novel_edge_weights}})
SELECT CAST(0 AS INTEGER) AS iteration, name, name AS label
FROM (SELECT src AS name FROM e UNION SELECT dst FROM e)
