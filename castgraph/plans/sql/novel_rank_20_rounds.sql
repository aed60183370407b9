-- Undamped weighted rank of every name of the novel graph after 20 rounds.
SELECT name, rank FROM ({{novel_rank_rounds}}) WHERE iteration = 20
