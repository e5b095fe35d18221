-- Per feed and calendar day: files, empty files, their rows and the last arrival.
WITH r AS (SELECT 'readings' AS feed, file_name FROM station_readings UNION ALL SELECT 'readings_raw', file_name FROM reading_lines
           UNION ALL SELECT 'views', file_name FROM page_views UNION ALL SELECT 'views_raw', file_name FROM view_lines),
n AS (SELECT feed, file_name, count(*) AS n FROM r GROUP BY ALL),
feeds AS (SELECT unnest(['readings', 'readings_raw', 'views', 'views_raw']) AS feed),
l AS (SELECT * FROM landing_files WHERE feed IN (SELECT feed FROM feeds)),
days AS (SELECT CAST(unnest(generate_series(min(covers_day), max(covers_day), INTERVAL 1 DAY)) AS DATE) AS day FROM l)
SELECT feeds.feed, days.day, count(l.file_name)::BIGINT AS files,
       count(CASE WHEN l.file_name IS NOT NULL AND n.n IS NULL THEN 1 END)::BIGINT AS empty_files,
       coalesce(sum(n.n), 0)::BIGINT AS row_count, max(l.arrived_at) AS last_arrived_at
FROM feeds CROSS JOIN days LEFT JOIN l ON l.feed = feeds.feed AND l.covers_day = days.day
LEFT JOIN n ON n.feed = l.feed AND n.file_name = l.file_name
GROUP BY feeds.feed, days.day ORDER BY feeds.feed, days.day
