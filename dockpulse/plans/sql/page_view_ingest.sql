-- Valid raw page-view lines as typed records.
SELECT file_name, line_no AS seq, string_split(line, ';')[1] AS project, string_split(line, ';')[2] AS page,
       string_split(line, ';')[3] AS language, CAST(string_split(line, ';')[4] AS BIGINT) AS views
FROM view_lines WHERE len(string_split(line, ';')) = 4 AND regexp_full_match(string_split(line, ';')[4], '-?[0-9]+') AND try_cast(string_split(line, ';')[4] AS BIGINT) IS NOT NULL
