-- The communities of the novel graph as text rows 'label<TAB>members', placed in label order.
SELECT row_number() OVER (ORDER BY label) AS pos, label || chr(9) || members AS value
FROM ({{novel_label_communities}})
