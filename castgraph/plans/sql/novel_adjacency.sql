-- One row per source of the novel graph: its (neighbour, weight) list ascending by neighbour.
SELECT src, list({'dst': dst, 'weight': weight} ORDER BY dst) AS neighbors, count(*) AS degree
FROM ({{novel_edge_weights}}) GROUP BY src
