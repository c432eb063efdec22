-- Per vendor batch: deliveries, rows, dates, symbol count, failure and never-valued symbols.
WITH totals AS (
  SELECT batch_id, count(DISTINCT requested_at) AS deliveries, count(*) AS "rows", count(DISTINCT bar_date) AS dates,
         CAST(arg_min(len(symbols), bar_date) AS INTEGER) AS symbols,
         bool_and(close IS NULL) AS failed,
         CAST(min(bar_date) AS DATE) AS first_date, CAST(max(bar_date) AS DATE) AS last_date
  FROM vendor_frames GROUP BY batch_id
),
cells AS (
  SELECT batch_id, i, close[i] AS v
  FROM vendor_frames, range(1, len(symbols) + 1) AS r(i)
  WHERE close IS NOT NULL
),
per_pos AS (
  SELECT batch_id, i, bool_and(v IS NULL OR isnan(v)) AS empty FROM cells GROUP BY batch_id, i
),
empties AS (
  SELECT batch_id, CAST(count(*) FILTER (WHERE empty) AS INTEGER) AS empty_symbols FROM per_pos GROUP BY batch_id
)
SELECT t.batch_id, t.deliveries, t."rows", t.dates, t.symbols, t.failed,
       CAST(coalesce(e.empty_symbols, 0) AS INTEGER) AS empty_symbols, t.first_date, t.last_date
FROM totals t LEFT JOIN empties e ON t.batch_id = e.batch_id
