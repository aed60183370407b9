-- Label of every vertex of the novel graph after 10 synchronous rounds.
SELECT name, label FROM ({{novel_label_rounds}}) WHERE iteration = 10
