-- Per project and language, the record with the most views (ties: smallest page).
WITH w AS (SELECT project, language, page, views, row_number() OVER (PARTITION BY project, language ORDER BY views DESC, page) AS rn
           FROM page_views WHERE views IS NOT NULL)
SELECT project, language, project || '_' || language AS project_language, page, views
FROM w WHERE rn = 1
ORDER BY views DESC, project_language, project, language
