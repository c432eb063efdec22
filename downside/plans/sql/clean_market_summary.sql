-- Market summary recomputed on keyed prices that are positive and finite.
WITH clean AS (
  SELECT date, ticker, adj_close,
         row_number() OVER (PARTITION BY ticker ORDER BY date ASC NULLS LAST, adj_close ASC) AS rn
  FROM upsert_raw_prices
  WHERE adj_close IS NOT NULL AND NOT isnan(adj_close) AND adj_close > 0
),
ret AS (
  SELECT *, adj_close / NULLIF(lag(adj_close) OVER w, 0) - 1 AS daily_return
  FROM clean WINDOW w AS (PARTITION BY ticker ORDER BY rn)
),
feat AS (
  SELECT date, daily_return,
         stddev_samp(daily_return) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS vol_30,
         adj_close / NULLIF(avg(adj_close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW), 0) AS price_to_ma50,
         adj_close / NULLIF(avg(adj_close) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW), 0) AS price_to_ma200
  FROM ret WINDOW w AS (PARTITION BY ticker ORDER BY rn)
),
metrics AS (
  SELECT date, avg(daily_return) AS avg_return, stddev_samp(daily_return) AS cross_sectional_vol,
         avg(vol_30) AS avg_vol_30,
         avg(CASE WHEN price_to_ma200 > 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS pct_above_ma200,
         avg(CASE WHEN price_to_ma50 > 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS pct_above_ma50
  FROM feat GROUP BY date
)
SELECT *,
       CASE WHEN avg_vol_30 > 0.025 AND pct_above_ma200 < 0.4 THEN 'high_risk'
            WHEN avg_vol_30 < 0.015 AND pct_above_ma200 > 0.6 THEN 'low_risk'
            ELSE 'moderate_risk' END AS market_regime,
       CASE WHEN avg_return > 0 AND pct_above_ma50 > 0.5 THEN 'bullish'
            WHEN avg_return < 0 AND pct_above_ma50 < 0.4 THEN 'bearish'
            ELSE 'neutral' END AS market_trend
FROM metrics
