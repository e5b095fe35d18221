-- Per date, the minute in which the most stations are within a run-out episode (gap 5 minutes).
WITH t AS (SELECT station, CASE WHEN regexp_full_match(ts_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(ts_text, '%d-%m-%Y %H:%M:%S') END AS ts FROM station_readings WHERE status = '0' AND available = '0'),
m AS (SELECT station, CAST(ts AS DATE) AS d, hour(ts) * 60 + minute(ts) AS mi FROM t WHERE ts IS NOT NULL),
g AS (SELECT *, mi - lag(mi) OVER (PARTITION BY station, d ORDER BY mi) AS gap FROM m),
e AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 5 THEN 1 ELSE 0 END)
             OVER (PARTITION BY station, d ORDER BY mi ROWS UNBOUNDED PRECEDING) AS ep FROM g),
eps AS (SELECT station, d, min(mi) AS first, max(mi) AS last FROM e GROUP BY station, d, ep),
c AS (SELECT d, minute, count(DISTINCT station) AS n
      FROM (SELECT station, d, unnest(range(first, last + 1)) AS minute FROM eps) GROUP BY d, minute),
p AS (SELECT *, max(n) OVER (PARTITION BY d) AS most FROM c)
SELECT strftime(d, '%Y-%m-%d') AS date, most::BIGINT AS stations,
       printf('%02d:%02d', min(minute) // 60, min(minute) % 60) AS peak_start, count(*)::BIGINT AS peak_minutes
FROM p WHERE n = most GROUP BY d, most ORDER BY date
