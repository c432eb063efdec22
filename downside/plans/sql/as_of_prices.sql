-- The keyed price table as it stood at landing time 2020-01-01 00:00:00.
WITH keyed AS (
  SELECT date, upper(trim(ticker, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) AS ticker,
         adj_close, loaded_at, source_file
  FROM raw_prices
  WHERE loaded_at <= TIMESTAMP '2020-01-01 00:00:00'
),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY date, ticker
           ORDER BY loaded_at DESC, (adj_close IS NULL) ASC, isnan(adj_close) DESC, adj_close DESC, source_file DESC) AS k
  FROM keyed
  WHERE date IS NOT NULL AND ticker IS NOT NULL AND ticker <> ''
)
SELECT date, ticker, adj_close, loaded_at, source_file FROM ranked WHERE k = 1
