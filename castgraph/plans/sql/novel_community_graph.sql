-- Edges and shared-line counts between the final communities of the novel graph (loops inside a community).
WITH e AS ({{novel_edge_weights}}),
l AS ({{novel_labels_10_rounds}})
SELECT ls.label AS src_label, ld.label AS dst_label, count(*) AS edges, sum(e.cnt) AS cnt
FROM e JOIN l ls ON e.src = ls.name JOIN l ld ON e.dst = ld.name
GROUP BY ls.label, ld.label
