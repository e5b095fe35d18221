-- Number of files in which each page won its group.
WITH w AS (SELECT file_name, project, language, page, views,
                  row_number() OVER (PARTITION BY file_name, project, language ORDER BY views DESC, page) AS rn
           FROM page_views WHERE views IS NOT NULL)
SELECT project, language, page, count(*)::BIGINT AS wins
FROM w WHERE rn = 1
GROUP BY project, language, page
ORDER BY wins DESC, project, language, page
