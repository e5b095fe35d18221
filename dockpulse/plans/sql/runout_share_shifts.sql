-- Per station, the date with the largest sum of rises and falls between pairs of dates before and after it.
WITH t AS (SELECT *, CASE WHEN regexp_full_match(ts_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(ts_text, '%d-%m-%Y %H:%M:%S') END AS ts FROM station_readings),
d AS (SELECT station, CAST(ts AS DATE) AS day, count(*) AS n, count(*) FILTER (status = '0' AND available = '0') AS ro FROM t WHERE ts IS NOT NULL GROUP BY ALL),
x AS (SELECT *, ro / n AS share FROM d),
u AS (SELECT c.station, c.day, sum(sign(f.share - e.share)) AS u
      FROM x c JOIN x e ON e.station = c.station AND e.day < c.day JOIN x f ON f.station = c.station AND f.day >= c.day GROUP BY ALL),
k AS (SELECT station, day, abs(u) AS k, row_number() OVER (PARTITION BY station ORDER BY abs(u) DESC, day) AS pos FROM u WHERE u <> 0)
SELECT k.station, k.day AS shift_date,
       sum(ro) FILTER (x.day < k.day) / sum(n) FILTER (x.day < k.day) AS share_before,
       sum(ro) FILTER (x.day >= k.day) / sum(n) FILTER (x.day >= k.day) AS share_after,
       least(1.0::DOUBLE, 2 * exp(-6 * k.k * k.k / (count(*)::DOUBLE ** 3 + count(*)::DOUBLE ** 2))) AS p_value
FROM k JOIN x USING (station) WHERE pos = 1 GROUP BY k.station, k.day, k.k ORDER BY p_value, station
