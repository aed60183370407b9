-- Saved rank and label states as typed rows: 'name<TAB>state<TAB>links', links as in the adjacency files.
-- A rank state must read as a number, a label state must not be empty; a bad link drops the row.
WITH rows AS (
    SELECT row_number() OVER () AS rid, job, round, value,
           length(value) - length(replace(value, chr(9), '')) AS tabs,
           split_part(value, chr(9), 1) AS name, split_part(value, chr(9), 2) AS state,
           split_part(value, chr(9), 3) AS links
    FROM round_states
),
links AS (SELECT rid, unnest(string_split(links, '|')) AS link FROM rows WHERE tabs = 2),
parts AS (
    SELECT rid, contains(link, ',') AS has_comma, regexp_extract(link, '^(.*),([^,]*)$', 2) AS wtext
    FROM links WHERE length(link) > 0
),
bad AS (
    SELECT DISTINCT rid FROM parts
    WHERE NOT has_comma
       OR NOT regexp_full_match(wtext, '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')
),
sums AS (
    SELECT rid, count(*) AS degree, sum(CAST(round(CAST(wtext AS DOUBLE) * 100000) AS BIGINT)) AS w5_sum
    FROM parts WHERE rid NOT IN (SELECT rid FROM bad) GROUP BY rid
)
SELECT job, CAST(round AS INTEGER) AS round, name, state,
       CASE WHEN job = 'rank' THEN CAST(state AS DOUBLE) END AS rank,
       coalesce(degree, 0) AS degree, coalesce(w5_sum, 0) AS w5_sum
FROM rows LEFT JOIN sums USING (rid)
WHERE tabs = 2 AND rid NOT IN (SELECT rid FROM bad)
  AND ((job = 'rank' AND regexp_full_match(state, '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?'))
       OR (job = 'label' AND length(state) > 0))
