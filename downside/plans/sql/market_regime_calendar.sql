-- Per year, dates in each (market regime, market trend).
SELECT CAST(year(date) AS INTEGER) AS year, market_regime, market_trend, count(*) AS days
FROM build_market_summary
WHERE date IS NOT NULL
GROUP BY 1, 2, 3
