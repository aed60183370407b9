-- For each name: the name it shares the most lines with (ties to the smallest), that count and its share.
WITH p AS ({{novel_line_pair_counts}})
SELECT src AS name, arg_min(dst, (-cnt, dst)) AS partner, max(cnt) AS cnt,
       max(cnt)::DOUBLE / sum(cnt)::DOUBLE AS share
FROM p GROUP BY src
