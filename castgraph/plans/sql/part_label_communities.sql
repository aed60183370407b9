-- Part communities after 10 synchronous weighted label rounds over the shared-order graph (ties to the smallest id).
WITH RECURSIVE b AS (
    SELECT DISTINCT l_orderkey, l_partkey AS item FROM lineitem
    WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL
),
p AS (
    SELECT x.item AS src, y.item AS dst, count(*) AS cnt
    FROM b x JOIN b y ON x.l_orderkey = y.l_orderkey AND x.item <> y.item
    GROUP BY x.item, y.item
),
e AS (
    SELECT src, dst,
           CAST(floor(cnt::DOUBLE / (sum(cnt) OVER (PARTITION BY src))::DOUBLE * 100000 + 0.5) AS BIGINT) AS w5
    FROM p
),
l(it, name, label) AS (
    SELECT 0, src, src FROM (SELECT DISTINCT src FROM e)
    UNION ALL
    SELECT it, name, label FROM (
        SELECT l.it + 1 AS it, e.src AS name, l.label,
               row_number() OVER (PARTITION BY e.src ORDER BY sum(e.w5) DESC, l.label ASC) AS rn
        FROM l JOIN e ON l.name = e.dst
        WHERE l.it < 10
        GROUP BY l.it, e.src, l.label
    ) WHERE rn = 1
)
SELECT label, count(*) AS size, string_agg(CAST(name AS VARCHAR), ',' ORDER BY name) AS members
FROM l WHERE it = 10 GROUP BY label
