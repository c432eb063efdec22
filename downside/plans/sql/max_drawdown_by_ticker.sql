-- Deepest drawdown per ticker, its earliest trough date, and the latest peak date before it.
WITH rows_in AS (
  SELECT ticker, date, adj_close, rolling_peak, drawdown
  FROM build_risk_signals
  WHERE date IS NOT NULL AND ticker IS NOT NULL AND drawdown IS NOT NULL AND NOT isnan(drawdown)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY drawdown, date, rolling_peak) AS k,
         count(*) OVER (PARTITION BY ticker) AS n
  FROM rows_in
),
trough AS (SELECT ticker, drawdown, date AS trough_date, rolling_peak AS peak_price, n FROM ranked WHERE k = 1)
SELECT t.ticker, t.drawdown AS max_drawdown, t.trough_date,
       (SELECT max(r.date) FROM rows_in r
         WHERE r.ticker = t.ticker AND r.adj_close = t.peak_price AND r.date <= t.trough_date) AS peak_date,
       t.peak_price, t.n AS "rows"
FROM trough t
