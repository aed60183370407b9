-- Unordered pairs whose two directions disagree after re-summing valid pair counts.
WITH v AS (
WITH f AS (
    SELECT source_file, value,
           length(value) - length(replace(value, chr(9), '')) AS tabs,
           string_split(value, chr(9)) AS parts
    FROM pair_count_lines
),
g AS (
    SELECT *, parts[1] AS left_side, parts[2] AS count_text,
           length(parts[1]) - length(replace(parts[1], ',', '')) AS commas,
           string_split(parts[1], ',') AS names
    FROM f
)
SELECT source_file, names[1] AS src, names[2] AS dst, TRY_CAST(count_text AS BIGINT) AS cnt
FROM g
WHERE length(value) > 0 AND tabs = 1 AND commas = 1
  AND length(names[1]) > 0 AND length(names[2]) > 0
  AND regexp_full_match(count_text, '[0-9]+') AND TRY_CAST(count_text AS BIGINT) IS NOT NULL
),
s AS (SELECT src, dst, sum(cnt) AS cnt FROM v WHERE src <> dst GROUP BY src, dst),
k AS (
    SELECT least(src, dst) AS a, greatest(src, dst) AS b,
           CASE WHEN src < dst THEN cnt ELSE 0 END AS ab,
           CASE WHEN src > dst THEN cnt ELSE 0 END AS ba
    FROM s
)
SELECT a, b, sum(ab) AS cnt_ab, sum(ba) AS cnt_ba FROM k GROUP BY a, b HAVING sum(ab) <> sum(ba)
