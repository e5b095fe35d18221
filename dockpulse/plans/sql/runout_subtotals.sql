-- Run-outs by station, weekday and hour, with every subtotal and the grand total.
WITH t AS (SELECT station, CASE WHEN regexp_full_match(ts_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(ts_text, '%d-%m-%Y %H:%M:%S') END AS ts FROM station_readings WHERE status = '0' AND available = '0'),
s AS (SELECT station, dayname(ts) AS weekday, hour(ts)::INTEGER AS hour FROM t WHERE ts IS NOT NULL)
SELECT station, weekday, hour, count(*)::BIGINT AS runouts FROM s GROUP BY CUBE (station, weekday, hour)
