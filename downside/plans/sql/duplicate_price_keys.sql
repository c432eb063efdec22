-- Staged (date, ticker) keys occurring more than once, with distinct prices (NaN as one value).
SELECT date, ticker, count(*) AS "rows", count(DISTINCT adj_close) AS prices,
       min(adj_close) FILTER (WHERE NOT isnan(adj_close)) AS min_price,
       max(adj_close) FILTER (WHERE NOT isnan(adj_close)) AS max_price
FROM stage_prices
WHERE date IS NOT NULL AND ticker IS NOT NULL
GROUP BY date, ticker
HAVING count(*) >= 2
