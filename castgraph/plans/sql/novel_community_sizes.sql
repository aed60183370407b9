-- How many communities of the novel graph have each size.
WITH c AS (SELECT label, count(*) AS size FROM ({{novel_labels_10_rounds}}) GROUP BY label)
SELECT size, count(*) AS communities, size * count(*) AS names FROM c GROUP BY size
