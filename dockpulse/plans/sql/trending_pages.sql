-- Per day, project and language, the ten pages whose views rose most since the day before.
WITH f AS (SELECT file_name, covers_day AS day FROM landing_files WHERE feed = 'views'),
v AS (SELECT day, project, language, page, sum(coalesce(views, 0))::BIGINT AS views
      FROM page_views JOIN f USING (file_name) GROUP BY ALL),
r AS (SELECT v.*, coalesce(p.views, 0) AS previous_views, v.views - coalesce(p.views, 0) AS rise
      FROM v LEFT JOIN v p ON p.day = v.day - 1 AND p.project = v.project AND p.language = v.language AND p.page = v.page
      WHERE v.day - 1 IN (SELECT day FROM f)),
k AS (SELECT *, row_number() OVER (PARTITION BY day, project, language ORDER BY rise DESC, page)::INTEGER AS rank
      FROM r WHERE rise > 0)
SELECT day, project, language, rank, page, views, previous_views, rise
FROM k WHERE rank <= 10 ORDER BY day, project, language, rank
