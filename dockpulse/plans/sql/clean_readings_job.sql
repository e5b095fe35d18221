-- The last valid raw line of every station and time, filed under the reading's own date.
WITH s AS (SELECT file_name, line_no, string_split(CASE WHEN line[1] = chr(65279) THEN line[2:] ELSE line END, ';') AS f FROM reading_lines),
v AS (SELECT *, f[5] AS ts_text FROM s WHERE len(f) = 7),
t AS (SELECT *, CASE WHEN regexp_full_match(ts_text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN try_strptime(ts_text, '%d-%m-%Y %H:%M:%S') END AS ts FROM v),
k AS (SELECT *, row_number() OVER (PARTITION BY f[2], ts ORDER BY file_name DESC, line_no DESC) AS k FROM t WHERE ts IS NOT NULL)
SELECT f[2] AS station, ts, CAST(ts AS DATE) AS reading_date, f[1] AS status, f[3] AS field_2, f[4] AS field_3,
       f[6] AS available, f[7] AS field_6, file_name, line_no
FROM k WHERE k = 1
