-- Run-outs per station and delivered reading file, with the file's batch number.
WITH b AS (SELECT file_name, (row_number() OVER (ORDER BY arrived_at, file_name) - 1)::BIGINT AS batch_id
           FROM landing_files WHERE feed = 'readings')
SELECT r.file_name, b.batch_id, r.station, count(*)::BIGINT AS runouts
FROM station_readings r JOIN b ON b.file_name = r.file_name
WHERE r.status = '0' AND r.available = '0'
GROUP BY 1, 2, 3 ORDER BY batch_id, runouts DESC, station
