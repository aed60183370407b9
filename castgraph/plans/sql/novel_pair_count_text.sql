-- Pair counts of the novel lines as 'src,dst<TAB>cnt'; pairs whose names hold ',' or a tab are not written.
SELECT src, dst, src || ',' || dst || chr(9) || CAST(cnt AS VARCHAR) AS value
FROM ({{novel_line_pair_counts}})
WHERE NOT (contains(src, ',') OR contains(src, chr(9)) OR contains(dst, ',') OR contains(dst, chr(9)))
