-- Top page per group after each file keeps only the last valid line of every title.
WITH v AS (SELECT file_name, line_no, string_split(line, ';')[1] AS project, string_split(line, ';')[2] AS page,
                  string_split(line, ';')[3] AS language, CAST(string_split(line, ';')[4] AS BIGINT) AS views
           FROM view_lines WHERE len(string_split(line, ';')) = 4 AND regexp_full_match(string_split(line, ';')[4], '-?[0-9]+') AND try_cast(string_split(line, ';')[4] AS BIGINT) IS NOT NULL),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, page ORDER BY line_no DESC) AS k FROM v)
         WHERE k = 1),
w AS (SELECT *, row_number() OVER (PARTITION BY project, language ORDER BY views DESC, page) AS rn FROM last)
SELECT project, language, project || '_' || language AS project_language, page, views
FROM w WHERE rn = 1 ORDER BY views DESC, project_language, project, language
