-- Cleaned dictionary: characters at or below U+0020 cut at both ends, blanks dropped, repeats merged.
WITH cleaned AS (
    SELECT entry_no, regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name
    FROM name_dictionary
)
SELECT name, min(entry_no) AS first_entry, count(*) AS entries
FROM cleaned
WHERE length(name) > 0
GROUP BY name
