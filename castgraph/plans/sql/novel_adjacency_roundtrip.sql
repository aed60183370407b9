-- Edges that survive writing adjacency text and reading it back, with their w5.
SELECT src, dst, w5 FROM ({{novel_edge_weights}})
WHERE NOT (regexp_matches(src, '[,|\t]') OR regexp_matches(dst, '[,|\t]'))
