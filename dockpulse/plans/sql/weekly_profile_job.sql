-- The hub station's weekday-and-hour profile from raw reading lines, bad lines and times skipped.
WITH s AS (SELECT string_split(line, ';') AS f FROM reading_lines),
r AS (SELECT f[5] AS ts_text FROM s WHERE len(f) = 7 AND f[1] = '0' AND f[6] = '0' AND f[2] = 'Central Plaza'),
t AS (SELECT CASE WHEN regexp_full_match(ts_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(ts_text, '%d-%m-%Y %H:%M:%S') END AS ts FROM r),
c AS (SELECT dayname(ts) || '_' || lpad(hour(ts)::VARCHAR, 2, '0') AS slot, count(*)::BIGINT AS runouts
      FROM t WHERE ts IS NOT NULL GROUP BY 1)
SELECT slot, runouts, (runouts::DOUBLE / sum(runouts) OVER ()) * 100 AS pct FROM c ORDER BY runouts DESC, slot
