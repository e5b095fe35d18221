-- The top-page ranking as tab-separated lines.
WITH w AS (SELECT project, language, page, views,
                  row_number() OVER (PARTITION BY project, language ORDER BY views DESC, page) AS rn
           FROM page_views WHERE views IS NOT NULL)
SELECT project || '_' || language || chr(9) || page || chr(9) || views::VARCHAR AS line FROM w WHERE rn = 1
