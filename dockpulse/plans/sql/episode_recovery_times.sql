-- Every run-out episode (gap 5 minutes) with the station's first later reading that shows bikes.
WITH t AS (SELECT station, available, CASE WHEN regexp_full_match(ts_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(ts_text, '%d-%m-%Y %H:%M:%S') END AS ts FROM station_readings WHERE status = '0'),
m AS (SELECT station, ts, CAST(ts AS DATE) AS d, hour(ts) * 60 + minute(ts) AS mi FROM t WHERE ts IS NOT NULL AND available = '0'),
g AS (SELECT *, mi - lag(mi) OVER (PARTITION BY station, d ORDER BY ts) AS gap FROM m),
e AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 5 THEN 1 ELSE 0 END)
             OVER (PARTITION BY station, d ORDER BY ts ROWS UNBOUNDED PRECEDING) AS ep FROM g),
eps AS (SELECT station, min(ts) AS start_ts, max(ts) AS end_ts FROM e GROUP BY station, d, ep),
b AS (SELECT station AS bike_station, ts AS bike_ts FROM t
      WHERE ts IS NOT NULL AND regexp_full_match(available, '[0-9]+') AND regexp_matches(available, '[1-9]')),
r AS (SELECT station, start_ts, end_ts, min(bike_ts) AS recovered_at
      FROM eps LEFT JOIN b ON bike_station = station AND bike_ts > end_ts GROUP BY ALL)
SELECT station, strftime(start_ts, '%Y-%m-%d') AS date, strftime(start_ts, '%H:%M:%S') AS start_time,
       strftime(end_ts, '%H:%M:%S') AS end_time, recovered_at,
       date_diff('minute', date_trunc('minute', end_ts), date_trunc('minute', recovered_at)) AS minutes
FROM r ORDER BY station, date, start_time
