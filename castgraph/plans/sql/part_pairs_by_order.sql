-- For every ordered pair of different parts, the orders buying both.
WITH b AS (
    SELECT DISTINCT l_orderkey, l_partkey AS item FROM lineitem
    WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL
)
SELECT x.item AS src, y.item AS dst, count(*) AS cnt
FROM b x JOIN b y ON x.l_orderkey = y.l_orderkey AND x.item <> y.item
GROUP BY x.item, y.item
