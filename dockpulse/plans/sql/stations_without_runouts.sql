-- Stations that never ran out, with their reading count.
SELECT station, count(*)::BIGINT AS readings
FROM station_readings
GROUP BY station
HAVING count(*) FILTER (WHERE status = '0' AND available = '0') = 0
ORDER BY readings DESC, station
