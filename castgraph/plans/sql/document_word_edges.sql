-- Weighted edges of the document word graph: per-source shares rounded half up to five decimals.
WITH t AS (SELECT *, sum(cnt) OVER (PARTITION BY src) AS total FROM ({{document_word_pair_counts}}))
SELECT src, dst, cnt,
       CAST(floor(cnt::DOUBLE / total::DOUBLE * 100000 + 0.5) AS BIGINT) AS w5,
       floor(cnt::DOUBLE / total::DOUBLE * 100000 + 0.5) / 100000 AS weight
FROM t WHERE total > 0
