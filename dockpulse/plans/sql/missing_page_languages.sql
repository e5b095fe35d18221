-- Per project and language, the ten most-viewed pages that the project has only in other languages.
WITH p AS (SELECT project, page, sum(coalesce(views, 0))::BIGINT AS views, count(DISTINCT language) AS languages FROM page_views GROUP BY ALL),
l AS (SELECT DISTINCT project, language FROM page_views),
m AS (SELECT l.project, l.language, p.page, p.views, p.languages FROM l JOIN p USING (project)
      ANTI JOIN page_views v ON v.project = l.project AND v.language = l.language AND v.page = p.page),
r AS (SELECT *, row_number() OVER (PARTITION BY project, language ORDER BY views DESC, page)::INTEGER AS rank FROM m)
SELECT project, language, rank, page, views, languages FROM r WHERE rank <= 10 ORDER BY project, language, rank
