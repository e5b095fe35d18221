-- Records and exact distinct titles per project and language.
SELECT project, language, count(*)::BIGINT AS records, count(DISTINCT page)::BIGINT AS pages
FROM page_views GROUP BY project, language ORDER BY project, language
