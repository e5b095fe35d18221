-- Run-out readings per station, largest first.
SELECT station, count(*)::BIGINT AS runouts
FROM station_readings
WHERE status = '0' AND available = '0'
GROUP BY station
ORDER BY runouts DESC, station
