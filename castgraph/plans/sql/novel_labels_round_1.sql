-- Label of every vertex of the novel graph after one synchronous round.
SELECT name, label FROM ({{novel_label_rounds}}) WHERE iteration = 1
