-- Number of run-out readings.
SELECT count(*)::BIGINT AS runouts
FROM station_readings
WHERE status = '0' AND available = '0'
