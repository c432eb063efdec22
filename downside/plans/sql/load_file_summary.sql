-- Per landed CSV file: lines, good and bad lines, date range and tickers of good lines.
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS good,
       count(*) FILTER (WHERE reason IS NOT NULL) AS bad,
       min(date) FILTER (WHERE reason IS NULL) AS first_date,
       max(date) FILTER (WHERE reason IS NULL) AS last_date,
       count(DISTINCT ticker) FILTER (WHERE reason IS NULL) AS tickers
FROM _parsed_load_lines
GROUP BY file_name
