-- What each day's load of raw reading files changes in the clean readings table.
WITH b AS (SELECT file_name, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS load_date FROM landing_files WHERE feed = 'readings_raw'),
s AS (SELECT load_date, file_name, line_no, string_split(CASE WHEN line[1] = chr(65279) THEN line[2:] ELSE line END, ';') AS f
      FROM reading_lines JOIN b USING (file_name)),
v AS (SELECT *, f[5] AS ts_text FROM s WHERE len(f) = 7),
t AS (SELECT *, CASE WHEN regexp_full_match(ts_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(ts_text, '%d-%m-%Y %H:%M:%S') END AS ts FROM v),
k AS (SELECT load_date, f[2] AS station, ts, max((file_name, line_no)) AS line FROM t WHERE ts IS NOT NULL GROUP BY ALL),
p AS (SELECT *, max(line) OVER (PARTITION BY station, ts ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM k),
c AS (SELECT load_date, CAST(ts AS DATE) AS reading_date, count(*) FILTER (before IS NULL) AS added,
             count(*) FILTER (line > before) AS replaced FROM p GROUP BY ALL)
SELECT load_date, reading_date, added, replaced, readings FROM
  (SELECT *, sum(added) OVER (PARTITION BY reading_date ORDER BY load_date)::BIGINT AS readings FROM c)
WHERE added + replaced > 0 ORDER BY load_date, reading_date
