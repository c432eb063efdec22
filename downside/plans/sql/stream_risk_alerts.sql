-- Rows whose risk signal is risk_off while the previous row of the ticker is not (or does not exist).
WITH s AS (
  SELECT *, lag(risk_signal) OVER (PARTITION BY ticker ORDER BY rn) AS prev FROM _panel
)
SELECT date, ticker, adj_close, vol_30, price_to_ma200, drawdown
FROM s
WHERE date IS NOT NULL AND ticker IS NOT NULL AND risk_signal = 'risk_off' AND (prev IS NULL OR prev <> 'risk_off')
