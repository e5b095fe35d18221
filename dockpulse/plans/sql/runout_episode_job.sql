-- The hub station's run-out episodes (gap 5 minutes) from raw reading lines.
WITH s AS (SELECT string_split(line, ';') AS f FROM reading_lines),
r AS (SELECT f[5] AS ts_text FROM s WHERE len(f) = 7 AND f[1] = '0' AND f[6] = '0' AND f[2] = 'Central Plaza'),
t AS (SELECT CASE WHEN regexp_full_match(ts_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(ts_text, '%d-%m-%Y %H:%M:%S') END AS ts FROM r),
m AS (SELECT ts, CAST(ts AS DATE) AS d, hour(ts) * 60 + minute(ts) AS mi FROM t WHERE ts IS NOT NULL),
g AS (SELECT *, mi - lag(mi) OVER (PARTITION BY d ORDER BY ts) AS gap FROM m),
e AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 5 THEN 1 ELSE 0 END)
             OVER (PARTITION BY d ORDER BY ts ROWS UNBOUNDED PRECEDING) AS ep FROM g)
SELECT strftime(d, '%Y-%m-%d') AS date, strftime(min(ts), '%H:%M:%S') AS start_time, count(*)::BIGINT AS readings
FROM e GROUP BY d, ep ORDER BY date, start_time
