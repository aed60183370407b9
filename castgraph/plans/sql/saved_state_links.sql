-- Valid saved state rows with their links: job, round, name, state, and one row per link (dst, weight as printed).
WITH rows AS (
    SELECT row_number() OVER () AS rid, job, round, value,
           length(value) - length(replace(value, chr(9), '')) AS tabs,
           split_part(value, chr(9), 1) AS name, split_part(value, chr(9), 2) AS state,
           split_part(value, chr(9), 3) AS links
    FROM round_states
),
links AS (SELECT rid, unnest(string_split(links, '|')) AS link FROM rows WHERE tabs = 2),
parts AS (
    SELECT rid, contains(link, ',') AS has_comma,
           regexp_extract(link, '^(.*),([^,]*)$', 1) AS dst,
           regexp_extract(link, '^(.*),([^,]*)$', 2) AS wtext
    FROM links WHERE length(link) > 0
),
bad AS (
    SELECT DISTINCT rid FROM parts
    WHERE NOT has_comma
       OR NOT regexp_full_match(wtext, '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')
),
valid AS (
    SELECT * FROM rows
    WHERE tabs = 2 AND rid NOT IN (SELECT rid FROM bad)
      AND ((job = 'rank' AND regexp_full_match(state, '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?'))
           OR (job = 'label' AND length(state) > 0))
)
SELECT v.job, CAST(v.round AS INTEGER) AS round, v.name, v.state, p.dst,
       CAST(p.wtext AS DOUBLE) AS weight
FROM valid v LEFT JOIN parts p ON v.rid = p.rid
