-- First run-out time and run-out count per station and date.
WITH t AS (SELECT station, CASE WHEN regexp_full_match(ts_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(ts_text, '%d-%m-%Y %H:%M:%S') END AS ts FROM station_readings WHERE status = '0' AND available = '0')
SELECT station, CAST(ts AS DATE) AS date, strftime(min(ts), '%H:%M:%S') AS first_time,
       count(*)::BIGINT AS runouts
FROM t WHERE ts IS NOT NULL
GROUP BY 1, 2 ORDER BY station, date
