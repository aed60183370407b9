-- Word communities of the document graph after 10 rounds: members ascending, comma-joined.
SELECT label, count(*) AS size, string_agg(name, ',' ORDER BY name) AS members
FROM ({{document_word_labels}}) GROUP BY label
