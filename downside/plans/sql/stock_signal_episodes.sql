-- Maximal runs of consecutive rows of a ticker with one risk signal.
WITH flagged AS (
  SELECT *, CASE WHEN lag(risk_signal) OVER (PARTITION BY ticker ORDER BY rn) IS NOT DISTINCT FROM risk_signal
                 THEN 0 ELSE 1 END AS st
  FROM _panel
),
runs AS (
  SELECT *, sum(st) OVER (PARTITION BY ticker ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM flagged
)
SELECT ticker, risk_signal, min(date) AS start_date, max(date) AS end_date, count(*) AS "rows",
       min(CASE WHEN NOT isnan(drawdown) THEN drawdown END) AS min_drawdown
FROM runs
WHERE date IS NOT NULL AND ticker IS NOT NULL
GROUP BY ticker, run, risk_signal
