-- Per station: readings, run-outs, last reading, run-out episodes (gap 5 minutes) and the slot with the most run-outs.
WITH t AS (SELECT station, status = '0' AND available = '0' AS empty, CASE WHEN regexp_full_match(ts_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(ts_text, '%d-%m-%Y %H:%M:%S') END AS ts FROM station_readings),
a AS (SELECT station, count(*) AS readings, count(*) FILTER (empty) AS runouts, max(ts) AS last_reading FROM t GROUP BY station),
m AS (SELECT station, ts, CAST(ts AS DATE) AS d, hour(ts) * 60 + minute(ts) AS mi FROM t WHERE empty AND ts IS NOT NULL),
g AS (SELECT *, mi - lag(mi) OVER (PARTITION BY station, d ORDER BY ts) AS gap FROM m),
e AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 5 THEN 1 ELSE 0 END)
             OVER (PARTITION BY station, d ORDER BY ts ROWS UNBOUNDED PRECEDING) AS ep FROM g),
n AS (SELECT station, count(*) AS readings FROM e GROUP BY station, d, ep),
eps AS (SELECT station, count(*) AS episodes, max(readings) AS longest_episode FROM n GROUP BY station),
s AS (SELECT station, dayname(ts) || '_' || lpad(hour(ts)::VARCHAR, 2, '0') AS worst_slot, count(*) AS c FROM m GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY station ORDER BY c DESC, worst_slot) = 1)
SELECT station, readings, runouts, last_reading, coalesce(episodes, 0)::BIGINT AS episodes,
       coalesce(longest_episode, 0)::BIGINT AS longest_episode, worst_slot
FROM a LEFT JOIN eps USING (station) LEFT JOIN s USING (station) ORDER BY station
