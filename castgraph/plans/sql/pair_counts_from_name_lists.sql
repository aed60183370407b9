-- For every ordered pair of different names, the name-list lines holding both.
WITH l AS (
    SELECT row_number() OVER () AS rid,
           list_distinct(list_filter(regexp_split_to_array(value, '[ \t]+'), lambda x: length(x) > 0)) AS names
    FROM name_list_lines
),
e AS (SELECT rid, unnest(names) AS name FROM l)
SELECT a.name AS src, b.name AS dst, count(*) AS cnt
FROM e a JOIN e b ON a.rid = b.rid AND a.name <> b.name
GROUP BY a.name, b.name
