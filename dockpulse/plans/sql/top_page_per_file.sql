-- Top page per project and language within each file.
WITH w AS (SELECT file_name, project, language, page, views,
                  row_number() OVER (PARTITION BY file_name, project, language ORDER BY views DESC, page) AS rn
           FROM page_views WHERE views IS NOT NULL)
SELECT file_name, project, language, project || '_' || language AS project_language, page, views
FROM w WHERE rn = 1
ORDER BY file_name, views DESC, project_language
