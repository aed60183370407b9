-- Adjacency rows of the novel graph as text: 'src<TAB>dst,w|...', neighbours ascending, weights with five decimals.
-- Edges whose names hold ',', '|' or a tab are not written.
WITH e AS (
    SELECT src, dst, w5 FROM ({{novel_edge_weights}})
    WHERE NOT (regexp_matches(src, '[,|\t]') OR regexp_matches(dst, '[,|\t]'))
)
SELECT src, src || chr(9) || string_agg(dst || ',' || CAST(w5 // 100000 AS VARCHAR) || '.'
                                        || lpad(CAST(w5 % 100000 AS VARCHAR), 5, '0'), '|' ORDER BY dst) AS value
FROM e GROUP BY src
