-- One row per word vertex of the document graph: rank after 20 rounds, label after 10.
WITH e AS ({{document_word_edges}}),
v AS (SELECT src AS name FROM e UNION SELECT dst FROM e)
SELECT v.name, coalesce(r.rank, 0.0) AS rank, l.label
FROM v LEFT JOIN ({{document_word_ranks}}) r ON v.name = r.name
       LEFT JOIN ({{document_word_labels}}) l ON v.name = l.name
