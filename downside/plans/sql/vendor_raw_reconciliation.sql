-- Vendor closes differing from the keyed raw close of the same date and ticker by more than 0.1%.
WITH v AS (SELECT date, upper(ticker) AS ticker, adj_close AS vendor_close FROM vendor_clean_closes),
r AS (SELECT date, ticker, adj_close AS raw_close FROM upsert_raw_prices
      WHERE adj_close IS NOT NULL AND NOT isnan(adj_close)),
m AS (SELECT v.date, v.ticker, vendor_close, raw_close, vendor_close / NULLIF(raw_close, 0) AS ratio
      FROM v JOIN r ON v.date = r.date AND v.ticker = r.ticker)
SELECT * FROM m WHERE ratio IS NULL OR abs(ratio - 1) > 0.001
