-- Undamped weighted rank of the novel graph after one round from 1.0 everywhere.
SELECT name, rank FROM ({{novel_rank_rounds}}) WHERE iteration = 1
