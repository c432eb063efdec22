-- The twenty dates with the lowest equal-weight market return.
WITH ranked AS (
  SELECT *, row_number() OVER (ORDER BY avg_return ASC, date ASC) AS rank
  FROM build_market_summary
  WHERE date IS NOT NULL AND avg_return IS NOT NULL AND NOT isnan(avg_return)
)
SELECT CAST(rank AS INTEGER) AS rank, date, avg_return, cross_sectional_vol, market_regime, market_trend
FROM ranked WHERE rank <= 20
