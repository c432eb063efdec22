-- Keyed prices more than ten times off both neighbours of their ticker.
SELECT ticker, date, adj_close, previous_close, next_close, source_file
FROM (
  SELECT *, lag(adj_close) OVER series AS previous_close, lead(adj_close) OVER series AS next_close
  FROM upsert_raw_prices
  WHERE adj_close IS NOT NULL AND NOT isnan(adj_close)
  WINDOW series AS (PARTITION BY ticker ORDER BY date)
)
WHERE (adj_close > 10 * previous_close AND adj_close > 10 * next_close)
   OR (10 * adj_close < previous_close AND 10 * adj_close < next_close)
