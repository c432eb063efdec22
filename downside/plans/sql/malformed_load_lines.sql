-- CSV load lines that do not parse, with the first failing check.
SELECT file_name, line_no, line, reason FROM _parsed_load_lines WHERE reason IS NOT NULL
