-- Per (ticker, year): first and last price in window order, return, volatility, risk-off rows, deepest drawdown.
SELECT ticker, CAST(year(date) AS INTEGER) AS year, count(*) AS "rows",
       first(adj_close ORDER BY rn) AS first_close,
       last(adj_close ORDER BY rn) AS last_close,
       last(adj_close ORDER BY rn) / NULLIF(first(adj_close ORDER BY rn), 0) - 1 AS year_return,
       avg(vol_30) AS mean_vol_30,
       count(*) FILTER (WHERE risk_signal = 'risk_off') AS risk_off_rows,
       min(CASE WHEN NOT isnan(drawdown) THEN drawdown END) AS min_drawdown
FROM _panel
WHERE date IS NOT NULL AND ticker IS NOT NULL
GROUP BY ticker, year(date)
