-- Readings whose own date is before the day of the file they were delivered in.
WITH t AS (SELECT file_name, station, ts_text, CASE WHEN regexp_full_match(ts_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(ts_text, '%d-%m-%Y %H:%M:%S') END AS ts FROM station_readings)
SELECT t.file_name, l.covers_day, t.station, t.ts_text, (l.covers_day - CAST(t.ts AS DATE))::INTEGER AS days_late
FROM t JOIN landing_files l ON l.file_name = t.file_name
WHERE t.ts IS NOT NULL AND CAST(t.ts AS DATE) < l.covers_day
