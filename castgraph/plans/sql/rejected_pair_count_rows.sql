-- Pair-count lines that do not parse, with the first reason that applies.
WITH f AS (
    SELECT source_file, value,
           length(value) - length(replace(value, chr(9), '')) AS tabs,
           string_split(value, chr(9)) AS parts
    FROM pair_count_lines
),
g AS (
    SELECT *, parts[2] AS count_text,
           length(parts[1]) - length(replace(parts[1], ',', '')) AS commas,
           string_split(parts[1], ',') AS names
    FROM f
),
classified AS (
    SELECT source_file, value,
           CASE WHEN length(value) = 0 THEN 'empty'
                WHEN tabs = 0 THEN 'no_tab'
                WHEN tabs > 1 THEN 'extra_tab'
                WHEN commas <> 1 OR length(names[1]) = 0 OR length(names[2]) = 0 THEN 'bad_pair'
                WHEN NOT regexp_full_match(count_text, '[0-9]+')
                     OR TRY_CAST(count_text AS BIGINT) IS NULL THEN 'bad_count'
           END AS reason
    FROM g
)
SELECT source_file, value, reason FROM classified WHERE reason IS NOT NULL
