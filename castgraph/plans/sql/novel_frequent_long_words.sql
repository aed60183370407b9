-- Words of at least 8 letters in at least 3 documents, by documents descending then word; the first 500.
WITH lines AS (
    SELECT DISTINCT ON (line_id) regexp_replace(file_name, '(\.txt|\.TXT)$', '') AS doc,
           regexp_replace(line, '\r$', '') AS line
    FROM novel_lines
    WHERE line IS NOT NULL
),
w AS (SELECT DISTINCT doc, unnest(regexp_extract_all(line, '\p{L}+')) AS name FROM lines),
c AS (SELECT name, count(DISTINCT doc) AS docs FROM w WHERE length(name) >= 8 GROUP BY name HAVING count(DISTINCT doc) >= 3)
SELECT name, docs, CAST(row_number() OVER (ORDER BY docs DESC, name ASC) AS INTEGER) AS place
FROM c ORDER BY docs DESC, name ASC LIMIT 500
