-- Ordered pairs of cleaned names where the inner one is a substring of the outer one.
WITH d AS (
    SELECT DISTINCT regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name
    FROM name_dictionary
),
names AS (SELECT name FROM d WHERE length(name) > 0)
SELECT o.name AS "outer", i.name AS "inner", strpos(o.name, i.name) AS at
FROM names o JOIN names i ON o.name <> i.name AND contains(o.name, i.name)
