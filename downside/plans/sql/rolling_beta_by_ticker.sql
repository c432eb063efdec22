-- Slope of each stock's returns on the market's over its last 60 rows, from the pairs where both are finite.
SELECT date, ticker, daily_return, market_return,
       CASE WHEN var_samp(m) OVER recent > 0 THEN covar_samp(r, m) OVER recent / var_samp(m) OVER recent END AS beta_60
FROM (
  SELECT f.date, f.ticker, f.adj_close, f.daily_return, k.avg_return AS market_return,
         CASE WHEN isfinite(f.daily_return) AND isfinite(k.avg_return) THEN f.daily_return END AS r,
         CASE WHEN isfinite(f.daily_return) AND isfinite(k.avg_return) THEN k.avg_return END AS m
  FROM build_price_features f LEFT JOIN build_market_metrics k ON f.date = k.date
)
-- Of rows equal in date and price, those after the first have a return of 0, or none where the price is 0.
WINDOW recent AS (
  PARTITION BY ticker ORDER BY date NULLS LAST, adj_close NULLS LAST,
    CASE WHEN adj_close = 0 THEN daily_return IS NULL ELSE daily_return = 0 END NULLS FIRST
  ROWS BETWEEN 59 PRECEDING AND CURRENT ROW
)
