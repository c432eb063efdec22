-- Staged prices: upper-cased tickers, rows without a price dropped.
SELECT date, upper(ticker) AS ticker, adj_close
FROM raw_prices
WHERE adj_close IS NOT NULL
