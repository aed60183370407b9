-- First issue of every dictionary entry: blank, repeat, padded or delimiter.
WITH c AS (
    SELECT entry_no, name AS raw,
           regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS clean
    FROM name_dictionary
),
firsts AS (
    SELECT clean, min(entry_no) AS first_entry FROM c WHERE length(clean) > 0 GROUP BY clean
),
classified AS (
    SELECT c.entry_no, c.raw AS name,
           CASE WHEN length(c.clean) = 0 THEN 'blank'
                WHEN c.entry_no > f.first_entry THEN 'repeat'
                WHEN c.clean <> c.raw THEN 'padded'
                WHEN regexp_matches(c.clean, '[,|\t \x{3000}]')
                     OR starts_with(c.clean, '$') OR starts_with(c.clean, '#') THEN 'delimiter'
           END AS issue
    FROM c LEFT JOIN firsts f ON c.clean = f.clean
)
SELECT entry_no, name, issue FROM classified WHERE issue IS NOT NULL
