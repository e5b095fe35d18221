-- Each station's three nearest stations, and for how many of its run-outs they reported, and had bikes, within five minutes.
WITH t AS (SELECT regexp_replace(trim(lower(station), ' '), ' +', ' ', 'g') AS k, status, available, field_2, field_3, CASE WHEN regexp_full_match(ts_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(ts_text, '%d-%m-%Y %H:%M:%S') END AS ts FROM station_readings),
c AS (SELECT k, field_2, field_3, count(*) AS c FROM t WHERE k <> '' GROUP BY ALL),
p AS (SELECT k, radians(field_2::DOUBLE) AS lat, radians(field_3::DOUBLE) AS lon FROM c
      QUALIFY row_number() OVER (PARTITION BY k ORDER BY c DESC, field_2, field_3) = 1),
d AS (SELECT a.k, b.k AS nearby_key,
             2 * 6371000 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))) AS distance_m
      FROM p a JOIN p b ON a.k <> b.k),
n AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY distance_m, nearby_key)::INTEGER AS rank FROM d QUALIFY rank <= 3),
o AS (SELECT k, ts, count(*) AS c FROM t WHERE ts IS NOT NULL AND status = '0' AND available = '0' GROUP BY ALL),
b AS (SELECT k AS nearby_key, ts AS seen, bool_or(status = '0' AND regexp_full_match(available, '[0-9]+') AND regexp_matches(available, '[1-9]')) AS bikes
      FROM t WHERE ts IS NOT NULL GROUP BY ALL),
w AS (SELECT n.k, rank, n.nearby_key, distance_m, o.ts, o.c, count(seen) > 0 AS reported, coalesce(bool_or(bikes), false) AS with_bikes
      FROM n JOIN o USING (k)
      LEFT JOIN b ON b.nearby_key = n.nearby_key AND seen BETWEEN o.ts - INTERVAL 5 MINUTE AND o.ts + INTERVAL 5 MINUTE GROUP BY ALL)
SELECT k AS station_key, rank, nearby_key, distance_m, sum(c)::BIGINT AS runouts,
       coalesce(sum(c) FILTER (reported), 0)::BIGINT AS reported, coalesce(sum(c) FILTER (with_bikes), 0)::BIGINT AS with_bikes
FROM w GROUP BY ALL ORDER BY station_key, rank
