-- Per key ticker of the keyed price table: the row with the latest date among usable prices.
WITH usable AS (
  SELECT * FROM upsert_raw_prices WHERE adj_close IS NOT NULL AND NOT isnan(adj_close)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS k FROM usable
)
SELECT ticker, date, adj_close, loaded_at FROM ranked WHERE k = 1
