-- Whole-word mentions: runs of letters equal to a cleaned dictionary name, with the word's place in the line.
WITH lines AS (
    SELECT DISTINCT ON (line_id) line_id,
           regexp_replace(file_name, '(\.txt|\.TXT)$', '') AS doc,
           line_no,
           regexp_extract_all(regexp_replace(line, '\r$', ''), '\p{L}+') AS words
    FROM novel_lines
    WHERE line IS NOT NULL
),
w AS (SELECT doc, line_no, unnest(words) AS name, generate_subscripts(words, 1) AS pos FROM lines)
SELECT doc, line_no, CAST(pos AS INTEGER) AS pos, name
FROM w WHERE name IN (SELECT name FROM ({{cleaned_dictionary}}))
