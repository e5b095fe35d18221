-- Per station and reading date: readings, run-outs and run-out share.
WITH t AS (SELECT station, status, available, CASE WHEN regexp_full_match(ts_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(ts_text, '%d-%m-%Y %H:%M:%S') END AS ts FROM station_readings)
SELECT station, CAST(ts AS DATE) AS date, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE status = '0' AND available = '0')::BIGINT AS runouts,
       (count(*) FILTER (WHERE status = '0' AND available = '0'))::DOUBLE / count(*) AS share
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2 ORDER BY station, date
