-- Per project and language, its first three records by views (ties by page).
WITH w AS (SELECT project, language, page, views,
                  row_number() OVER (PARTITION BY project, language ORDER BY views DESC, page) AS rn
           FROM page_views WHERE views IS NOT NULL)
SELECT project, language, project || '_' || language AS project_language, rn::INTEGER AS rank, page, views
FROM w WHERE rn <= 3 ORDER BY project, language, rank
