-- Number of distinct stations with a run-out.
SELECT count(DISTINCT station)::BIGINT AS stations
FROM station_readings
WHERE status = '0' AND available = '0'
