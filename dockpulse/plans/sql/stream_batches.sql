-- Batch number of each 'readings' file by arrival, ties by file name.
SELECT file_name, arrived_at, (row_number() OVER (ORDER BY arrived_at, file_name) - 1)::BIGINT AS batch_id
FROM landing_files WHERE feed = 'readings' ORDER BY batch_id
