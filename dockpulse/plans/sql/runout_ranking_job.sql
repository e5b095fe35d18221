-- Station ranking from raw reading lines, malformed lines skipped.
WITH s AS (SELECT string_split(line, ';') AS f FROM reading_lines)
SELECT f[2] AS station, count(*)::BIGINT AS runouts
FROM s WHERE len(f) = 7 AND f[1] = '0' AND f[6] = '0'
GROUP BY 1 ORDER BY runouts DESC, station
