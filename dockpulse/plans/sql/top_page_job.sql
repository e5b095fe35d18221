-- Top page per project and language from raw page-view lines, invalid lines skipped.
WITH v AS (SELECT string_split(line, ';')[1] AS project, string_split(line, ';')[2] AS page,
                  string_split(line, ';')[3] AS language, CAST(string_split(line, ';')[4] AS BIGINT) AS views
           FROM view_lines WHERE len(string_split(line, ';')) = 4 AND regexp_full_match(string_split(line, ';')[4], '-?[0-9]+') AND try_cast(string_split(line, ';')[4] AS BIGINT) IS NOT NULL),
w AS (SELECT *, row_number() OVER (PARTITION BY project, language ORDER BY views DESC, page) AS rn FROM v)
SELECT project, language, project || '_' || language AS project_language, page, views
FROM w WHERE rn = 1 ORDER BY views DESC, project_language, project, language
