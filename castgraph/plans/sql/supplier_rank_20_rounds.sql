-- Undamped weighted rank of every supplier after 20 rounds over the shared-order graph.
-- The graph is symmetric, so every source also receives in every round.
WITH RECURSIVE b AS (
    SELECT DISTINCT l_orderkey, l_suppkey AS item FROM lineitem
    WHERE l_orderkey IS NOT NULL AND l_suppkey IS NOT NULL
),
p AS (
    SELECT x.item AS src, y.item AS dst, count(*) AS cnt
    FROM b x JOIN b y ON x.l_orderkey = y.l_orderkey AND x.item <> y.item
    GROUP BY x.item, y.item
),
e AS (
    SELECT src, dst,
           floor(cnt::DOUBLE / (sum(cnt) OVER (PARTITION BY src))::DOUBLE * 100000 + 0.5) / 100000 AS weight
    FROM p
),
r(it, name, rank) AS (
    SELECT 0, src, 1.0::DOUBLE FROM (SELECT DISTINCT src FROM e)
    UNION ALL
    SELECT r.it + 1, e.dst, sum(r.rank * e.weight)
    FROM r JOIN e ON r.name = e.src
    WHERE r.it < 20
    GROUP BY r.it, e.dst
)
SELECT name AS supplier, rank FROM r WHERE it = 20
