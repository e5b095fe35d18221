-- All readings of the hub station.
SELECT status, station, field_2, field_3, ts_text, available, field_6, file_name
FROM station_readings
WHERE station = 'Central Plaza'
