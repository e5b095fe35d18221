-- Top page per group after keeping each file's last record of every title.
WITH last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, page ORDER BY seq DESC) AS k
                            FROM page_views) WHERE k = 1),
w AS (SELECT project, language, page, views, row_number() OVER (PARTITION BY project, language ORDER BY views DESC, page) AS rn FROM last WHERE views IS NOT NULL)
SELECT project, language, project || '_' || language AS project_language, page, views
FROM w WHERE rn = 1
ORDER BY views DESC, project_language, project, language
