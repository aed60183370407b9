-- One row per vertex of the novel graph: rank after 20 rounds and label after 10.
WITH e AS ({{novel_edge_weights}}),
v AS (SELECT src AS name FROM e UNION SELECT dst FROM e)
SELECT v.name, coalesce(r.rank, 0.0) AS rank, l.label
FROM v LEFT JOIN ({{novel_rank_20_rounds}}) r ON v.name = r.name
       LEFT JOIN ({{novel_labels_10_rounds}}) l ON v.name = l.name
