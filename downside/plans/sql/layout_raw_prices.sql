-- The laid-out raw table holds exactly the raw rows.
SELECT date, ticker, adj_close, source_file, loaded_at FROM raw_prices
