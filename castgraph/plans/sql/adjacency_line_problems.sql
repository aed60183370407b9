-- Adjacency lines whose form breaks what the rank and label jobs assume, first problem only:
-- unparsed, repeated_source, unsorted (or repeated neighbours), self_link, weight_sum.
WITH rows AS (
    SELECT row_number() OVER () AS rid, source_file, value,
           length(value) - length(replace(value, chr(9), '')) AS tabs,
           split_part(value, chr(9), 1) AS name, split_part(value, chr(9), 2) AS links
    FROM adjacency_lines
),
links AS (
    SELECT rid, link, ordinality AS i
    FROM rows, unnest(string_split(links, '|')) WITH ORDINALITY AS u(link, ordinality)
    WHERE tabs = 1
),
parts AS (
    SELECT rid, i, contains(link, ',') AS has_comma,
           regexp_extract(link, '^(.*),([^,]*)$', 1) AS dst,
           regexp_extract(link, '^(.*),([^,]*)$', 2) AS wtext
    FROM links WHERE length(link) > 0
),
bad AS (
    SELECT DISTINCT rid FROM parts
    WHERE NOT has_comma
       OR NOT regexp_full_match(wtext, '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')
),
lists AS (
    SELECT rid, list(dst ORDER BY i) AS dsts, count(*) AS degree,
           sum(CAST(round(CAST(wtext AS DOUBLE) * 100000) AS BIGINT)) AS w5_sum
    FROM parts WHERE rid NOT IN (SELECT rid FROM bad) GROUP BY rid
),
copies AS (SELECT name, count(*) AS copies FROM rows GROUP BY name),
checked AS (
    SELECT r.source_file, r.name,
           CASE
               WHEN r.tabs <> 1 OR length(r.name) = 0 OR r.rid IN (SELECT rid FROM bad) THEN 'unparsed'
               WHEN c.copies > 1 THEN 'repeated_source'
               WHEN coalesce(list_sort(l.dsts) <> l.dsts OR len(list_distinct(l.dsts)) <> len(l.dsts), false) THEN 'unsorted'
               WHEN coalesce(list_contains(l.dsts, r.name), false) THEN 'self_link'
               WHEN abs(coalesce(l.w5_sum, 0) - 100000) > coalesce(l.degree, 0) / 2.0 THEN 'weight_sum'
           END AS problem
    FROM rows r LEFT JOIN lists l ON r.rid = l.rid JOIN copies c ON r.name = c.name
)
SELECT source_file, name, problem FROM checked WHERE problem IS NOT NULL
