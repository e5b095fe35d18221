-- Station ranking over the first week's reading files (one listed name does not exist).
SELECT station, count(*)::BIGINT AS runouts
FROM station_readings
WHERE status = '0' AND available = '0'
  AND file_name IN ('archive/readings_20240304_p000.csv', 'archive/readings_20240305_p000.csv',
                    'archive/readings_20240306_p000.csv', 'archive/readings_20240307_p000.csv',
                    'archive/readings_20240308_p000.csv', 'archive/readings_20240309_p000.csv',
                    'archive/readings_20240310_p000.csv', 'archive/no_such_file.csv')
GROUP BY station
ORDER BY runouts DESC, station
