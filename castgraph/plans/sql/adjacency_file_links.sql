-- Every link of every valid adjacency line: 'name<TAB>dst,weight|...', split at the last comma of a link.
-- A line with no tab or more than one, an empty name, a link without a comma or a weight that
-- does not read as a number is dropped whole; empty links (a trailing '|') are ignored.
WITH rows AS (
    SELECT row_number() OVER () AS rid, source_file, value,
           length(value) - length(replace(value, chr(9), '')) AS tabs,
           split_part(value, chr(9), 1) AS name, split_part(value, chr(9), 2) AS links
    FROM adjacency_lines
),
links AS (
    SELECT rid, name, unnest(string_split(links, '|')) AS link
    FROM rows WHERE tabs = 1 AND length(name) > 0
),
parts AS (
    SELECT rid, name, link, contains(link, ',') AS has_comma,
           regexp_extract(link, '^(.*),([^,]*)$', 1) AS dst,
           regexp_extract(link, '^(.*),([^,]*)$', 2) AS wtext
    FROM links WHERE length(link) > 0
),
bad AS (
    SELECT DISTINCT rid FROM parts
    WHERE NOT has_comma
       OR NOT regexp_full_match(wtext, '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')
)
SELECT name AS src, dst, CAST(wtext AS DOUBLE) AS weight,
       CAST(round(CAST(wtext AS DOUBLE) * 100000) AS BIGINT) AS w5
FROM parts WHERE rid NOT IN (SELECT rid FROM bad)
