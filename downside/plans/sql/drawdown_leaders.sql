-- Per date, the ten rows deepest below their running peak.
WITH ranked AS (
  SELECT date, ticker, drawdown, adj_close, rolling_peak,
         row_number() OVER (PARTITION BY date ORDER BY drawdown ASC, ticker ASC NULLS LAST, adj_close ASC) AS rank
  FROM build_risk_signals
  WHERE date IS NOT NULL AND drawdown IS NOT NULL AND NOT isnan(drawdown)
)
SELECT date, CAST(rank AS INTEGER) AS rank, ticker, drawdown, adj_close, rolling_peak
FROM ranked WHERE rank <= 10
