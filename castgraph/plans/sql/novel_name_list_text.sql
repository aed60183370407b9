-- Name lists of the novel lines as text: names without white space joined by one space, then a tab.
WITH m AS ({{novel_mentions_by_line}})
SELECT doc, line_no,
       coalesce(string_agg(name, ' ' ORDER BY pos) FILTER (WHERE NOT regexp_matches(name, '[ \t\n\r]')), '')
       || chr(9) AS value
FROM m GROUP BY line_id, doc, line_no
