-- Raw page-view lines with the wrong field count or a views text that is not a 64-bit integer.
SELECT file_name, line_no, line,
       CASE WHEN len(string_split(line, ';')) <> 4 THEN 'fields' ELSE 'views' END AS reason
FROM view_lines WHERE NOT (len(string_split(line, ';')) = 4 AND regexp_full_match(string_split(line, ';')[4], '-?[0-9]+') AND try_cast(string_split(line, ';')[4] AS BIGINT) IS NOT NULL)
