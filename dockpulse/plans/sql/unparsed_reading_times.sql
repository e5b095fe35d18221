-- Readings whose time text does not parse.
SELECT status, station, field_2, field_3, ts_text, available, field_6, file_name
FROM station_readings
WHERE (CASE WHEN regexp_full_match(ts_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(ts_text, '%d-%m-%Y %H:%M:%S') END) IS NULL
