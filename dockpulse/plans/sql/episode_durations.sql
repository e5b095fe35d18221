-- Every run-out episode (gap 5 minutes) with first and last time and length in minutes.
WITH t AS (SELECT station, CASE WHEN regexp_full_match(ts_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(ts_text, '%d-%m-%Y %H:%M:%S') END AS ts FROM station_readings WHERE status = '0' AND available = '0'),
m AS (SELECT station, ts, CAST(ts AS DATE) AS d, hour(ts) * 60 + minute(ts) AS mi FROM t WHERE ts IS NOT NULL),
g AS (SELECT *, mi - lag(mi) OVER (PARTITION BY station, d ORDER BY ts) AS gap FROM m),
e AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 5 THEN 1 ELSE 0 END)
             OVER (PARTITION BY station, d ORDER BY ts ROWS UNBOUNDED PRECEDING) AS ep FROM g)
SELECT station, strftime(d, '%Y-%m-%d') AS date, strftime(min(ts), '%H:%M:%S') AS start_time,
       strftime(max(ts), '%H:%M:%S') AS end_time, count(*)::BIGINT AS readings,
       (max(mi) - min(mi))::INTEGER AS minutes
FROM e GROUP BY station, d, ep ORDER BY station, date, start_time
