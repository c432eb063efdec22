-- Runs of consecutive dates in one market regime.
WITH flagged AS (
  SELECT *, CASE WHEN lag(market_regime) OVER (ORDER BY date) IS NOT DISTINCT FROM market_regime THEN 0 ELSE 1 END AS st
  FROM build_market_summary WHERE date IS NOT NULL
),
runs AS (
  SELECT *, sum(st) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM flagged
)
SELECT market_regime, min(date) AS start_date, max(date) AS end_date, count(*) AS days, avg(avg_return) AS mean_avg_return
FROM runs
GROUP BY run, market_regime
