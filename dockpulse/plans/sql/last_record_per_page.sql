-- Per file and title, the record with the largest seq.
WITH w AS (SELECT *, row_number() OVER (PARTITION BY file_name, page ORDER BY seq DESC) AS rn FROM page_views)
SELECT file_name, page, project, language, views, seq FROM w WHERE rn = 1
