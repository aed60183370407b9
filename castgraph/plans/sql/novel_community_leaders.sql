-- Per final community: size, highest-ranked member (rank rounded to 6, ties to the smallest name) and rank sum.
WITH j AS (
    SELECT l.label, l.name, coalesce(r.rank, 0.0) AS rank
    FROM ({{novel_labels_10_rounds}}) l LEFT JOIN ({{novel_rank_20_rounds}}) r ON l.name = r.name
)
SELECT label, count(*) AS size,
       arg_min(name, (-round(rank, 6), name)) AS leader,
       arg_min(rank, (-round(rank, 6), name)) AS leader_rank,
       sum(rank) AS rank_sum
FROM j GROUP BY label
