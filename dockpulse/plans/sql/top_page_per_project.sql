-- Per project, the record with the most views over all languages.
WITH w AS (SELECT project, language, page, views,
                  row_number() OVER (PARTITION BY project ORDER BY views DESC, page, language) AS rn
           FROM page_views WHERE views IS NOT NULL)
SELECT project, language, page, views FROM w WHERE rn = 1 ORDER BY views DESC, project
