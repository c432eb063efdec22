-- Equal-weight index compounded from daily mean returns, with running peak and drawdown.
WITH lv AS (
  SELECT date, avg_return,
         product(1 + CASE WHEN avg_return IS NULL OR isnan(avg_return) THEN 0 ELSE avg_return END)
           OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS index_level
  FROM build_market_metrics WHERE date IS NOT NULL
),
pk AS (
  SELECT *, max(index_level) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS index_peak FROM lv
)
SELECT date, avg_return, index_level, index_peak, index_level / NULLIF(index_peak, 0) - 1 AS index_drawdown
FROM pk
