-- Each parseable run-out with its weekday-and-hour slot.
WITH t AS (SELECT station, ts_text, CASE WHEN regexp_full_match(ts_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(ts_text, '%d-%m-%Y %H:%M:%S') END AS ts FROM station_readings WHERE status = '0' AND available = '0')
SELECT station, ts_text, ts, dayname(ts) || '_' || lpad(hour(ts)::VARCHAR, 2, '0') AS slot
FROM t WHERE ts IS NOT NULL
