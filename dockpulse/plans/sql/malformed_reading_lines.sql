-- Raw reading lines without exactly seven ';'-separated fields.
SELECT file_name, line_no, line, len(string_split(line, ';'))::INTEGER AS fields
FROM reading_lines WHERE len(string_split(line, ';')) <> 7
