-- All stations' run-outs per weekday-and-hour slot with the slot's share of all.
WITH t AS (SELECT CASE WHEN regexp_full_match(ts_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(ts_text, '%d-%m-%Y %H:%M:%S') END AS ts FROM station_readings WHERE status = '0' AND available = '0'),
s AS (SELECT dayname(ts) || '_' || lpad(hour(ts)::VARCHAR, 2, '0') AS slot, count(*)::BIGINT AS runouts
      FROM t WHERE ts IS NOT NULL GROUP BY 1)
SELECT slot, runouts, (runouts::DOUBLE / sum(runouts) OVER ()) * 100 AS pct
FROM s ORDER BY runouts DESC, slot
