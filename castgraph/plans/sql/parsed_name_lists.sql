-- Name-list lines split back into arrays of names, with the document taken from the file name.
SELECT regexp_replace(regexp_replace(source_file, '^out1/', ''), '-r-[0-9]+$', '') AS doc,
       list_filter(regexp_split_to_array(value, '[ \t]+'), lambda x: length(x) > 0) AS names
FROM name_list_lines
