-- Every run-out reading, unchanged.
SELECT status, station, field_2, field_3, ts_text, available, field_6, file_name
FROM station_readings
WHERE status = '0' AND available = '0'
