-- Vertices whose label differs between rounds 9 and 10, and whether round 8 already had label 10.
WITH h AS ({{novel_label_rounds}}),
w AS (
    SELECT name,
           max(label) FILTER (WHERE iteration = 8) AS l8,
           max(label) FILTER (WHERE iteration = 9) AS l9,
           max(label) FILTER (WHERE iteration = 10) AS l10
    FROM h WHERE iteration >= 8 GROUP BY name
)
SELECT name, l9 AS label_9, l10 AS label_10, l8 = l10 AS back FROM w WHERE l9 <> l10
