-- Minutes since the station's previous run-out that day, per run-out.
WITH t AS (SELECT station, CASE WHEN regexp_full_match(ts_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(ts_text, '%d-%m-%Y %H:%M:%S') END AS ts FROM station_readings WHERE status = '0' AND available = '0'),
m AS (SELECT station, ts, CAST(ts AS DATE) AS d, hour(ts) * 60 + minute(ts) AS mi FROM t WHERE ts IS NOT NULL)
SELECT station, ts, (mi - lag(mi) OVER (PARTITION BY station, d ORDER BY ts))::INTEGER AS gap_minutes FROM m
