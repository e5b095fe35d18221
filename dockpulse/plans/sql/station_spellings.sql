-- Every spelling of a station's name, its key and the most common spelling with that key.
WITH s AS (SELECT station, regexp_replace(trim(lower(station), ' '), ' +', ' ', 'g') AS station_key, count(*)::BIGINT AS readings
           FROM station_readings GROUP BY station)
SELECT station, station_key,
       first_value(station) OVER (PARTITION BY station_key ORDER BY readings DESC, station) AS common_name, readings
FROM s ORDER BY station_key, station
