-- Weighted supplier graph: shared-order counts as per-source shares rounded half up to five decimals.
WITH b AS (
    SELECT DISTINCT l_orderkey, l_suppkey AS item FROM lineitem
    WHERE l_orderkey IS NOT NULL AND l_suppkey IS NOT NULL
),
p AS (
    SELECT x.item AS src, y.item AS dst, count(*) AS cnt
    FROM b x JOIN b y ON x.l_orderkey = y.l_orderkey AND x.item <> y.item
    GROUP BY x.item, y.item
),
t AS (SELECT *, sum(cnt) OVER (PARTITION BY src) AS total FROM p)
SELECT src, dst, cnt,
       CAST(floor(cnt::DOUBLE / total::DOUBLE * 100000 + 0.5) AS BIGINT) AS w5,
       floor(cnt::DOUBLE / total::DOUBLE * 100000 + 0.5) / 100000 AS weight
FROM t
