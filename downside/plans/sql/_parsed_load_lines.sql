-- Every CSV load line with its fields parsed and the first failing check, if any.
WITH f AS (
  SELECT file_name, line_no, line, string_split(regexp_replace(line, '\r$', ''), ',') AS parts FROM load_lines
),
p AS (
  SELECT *, len(parts) AS n, parts[1] AS d, parts[2] AS t, parts[3] AS px FROM f
),
v AS (
  SELECT *,
         CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS date,
         CASE WHEN lower(px) = 'nan' THEN CAST('nan' AS DOUBLE)
              WHEN regexp_full_match(px, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(px AS DOUBLE) END AS adj_close
  FROM p
)
SELECT file_name, line_no, line, date, t AS ticker, adj_close,
       CASE WHEN n <> 3 THEN 'field_count'
            WHEN date IS NULL THEN 'bad_date'
            WHEN length(t) = 0 THEN 'empty_ticker'
            WHEN adj_close IS NULL THEN 'bad_price' END AS reason
FROM v
