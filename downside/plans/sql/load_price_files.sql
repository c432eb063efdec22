-- Good CSV load lines as typed price rows.
SELECT date, ticker, adj_close, file_name, line_no FROM _parsed_load_lines WHERE reason IS NULL
