-- Per station: readings, run-outs and run-out share.
SELECT station, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE status = '0' AND available = '0')::BIGINT AS runouts,
       (count(*) FILTER (WHERE status = '0' AND available = '0'))::DOUBLE / count(*) AS share
FROM station_readings
GROUP BY station
ORDER BY share DESC, station
