-- Usable long vendor closes with dashed tickers, all batches appended.
SELECT date, replace(ticker, '.', '-') AS ticker, adj_close
FROM unpivot_vendor_closes
WHERE adj_close IS NOT NULL AND NOT isnan(adj_close)
