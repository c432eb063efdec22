-- Each ticker's last dated row in window order.
WITH nxt AS (
  SELECT *, lead(date) OVER (PARTITION BY ticker ORDER BY rn) AS next_date FROM _panel
)
SELECT ticker, date, adj_close, vol_30, price_to_ma200, drawdown, vol_regime, trend_regime, risk_signal
FROM nxt
WHERE date IS NOT NULL AND ticker IS NOT NULL AND next_date IS NULL
