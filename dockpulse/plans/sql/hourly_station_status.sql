-- Each station's latest reading with a number of bikes at every full hour, at most 6 hours old.
WITH t AS (SELECT station, CASE WHEN regexp_full_match(ts_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(ts_text, '%d-%m-%Y %H:%M:%S') END AS ts, TRY_CAST(available AS BIGINT) AS bikes
           FROM station_readings WHERE status = '0' AND regexp_full_match(available, '[0-9]+')),
r AS (SELECT station, ts, min(bikes) AS bikes FROM t WHERE ts IS NOT NULL AND bikes IS NOT NULL GROUP BY station, ts),
h AS (SELECT station, ts, bikes, unnest(generate_series(date_trunc('hour', ts), date_trunc('hour', ts) + INTERVAL 7 HOUR, INTERVAL 1 HOUR)) AS hour FROM r)
SELECT station, hour, bikes, CAST(floor(epoch(hour - ts) / 60) AS INTEGER) AS age_minutes
FROM h WHERE hour >= ts AND hour - ts <= INTERVAL 6 HOUR
QUALIFY row_number() OVER (PARTITION BY station, hour ORDER BY ts DESC) = 1
ORDER BY station, hour
