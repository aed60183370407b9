-- Valid pair counts re-summed per ordered pair, with the rows and files behind each sum.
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
)
SELECT src, dst, sum(cnt) AS cnt, count(*) AS "rows", count(DISTINCT source_file) AS files
FROM v GROUP BY src, dst
