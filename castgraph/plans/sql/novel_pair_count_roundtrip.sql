-- Pair counts that survive writing as text and reading back: all but pairs with ',' or a tab in a name.
SELECT src, dst, cnt FROM ({{novel_line_pair_counts}})
WHERE NOT (contains(src, ',') OR contains(src, chr(9)) OR contains(dst, ',') OR contains(dst, chr(9)))
