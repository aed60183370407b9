-- All names by rank rounded to 6 decimals descending, then name.
SELECT row_number() OVER (ORDER BY round(rank, 6) DESC, name ASC) AS pos, name, rank
FROM ({{novel_rank_20_rounds}})
