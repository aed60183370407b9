-- The ranking of the novel graph as text rows 'rank with six decimals<TAB>name', by place.
SELECT pos, printf('%.6f', rank) || chr(9) || name AS value FROM ({{novel_ranking}})
