-- Raw reading lines with exactly seven fields, split into their text fields.
WITH s AS (SELECT file_name, line_no, string_split(line, ';') AS f FROM reading_lines)
SELECT file_name, line_no, f[1] AS status, f[2] AS station, f[3] AS field_2, f[4] AS field_3,
       f[5] AS ts_text, f[6] AS available, f[7] AS field_6
FROM s WHERE len(f) = 7
