-- Names of the novel graph grouped by their label after 10 rounds, ascending, comma-joined.
SELECT label, count(*) AS size, string_agg(name, ',' ORDER BY name) AS members
FROM ({{novel_labels_10_rounds}})
GROUP BY label
