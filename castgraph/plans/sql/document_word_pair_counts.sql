-- Word graph of the shared documents: lines are pieces of a text between line breaks; the word list is the
-- 500 words of at least 8 letters found in the most documents (at least 3); pairs count lines holding both.
WITH docs AS (SELECT doc_id, text FROM documents WHERE text IS NOT NULL),
words AS (SELECT DISTINCT doc_id, unnest(regexp_extract_all(text, '\p{L}+')) AS w FROM docs),
counted AS (
    SELECT w, count(*) AS docs FROM words WHERE length(w) >= 8 GROUP BY w HAVING count(*) >= 3
),
dict AS (SELECT w AS name FROM counted ORDER BY docs DESC, w ASC LIMIT 500),
pieces AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS piece,
           generate_subscripts(string_split(text, chr(10)), 1) AS line_no
    FROM docs
),
m AS (
    SELECT DISTINCT doc_id, line_no, unnest(regexp_extract_all(piece, '\p{L}+')) AS name
    FROM pieces
),
hits AS (SELECT * FROM m WHERE name IN (SELECT name FROM dict))
SELECT a.name AS src, b.name AS dst, count(*) AS cnt
FROM hits a JOIN hits b ON a.doc_id = b.doc_id AND a.line_no = b.line_no AND a.name <> b.name
GROUP BY a.name, b.name
