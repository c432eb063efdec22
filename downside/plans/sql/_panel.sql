-- Every staged row with its row number in ticker order, features, forward label, peak and regimes.
WITH staged AS (
  SELECT date, upper(ticker) AS ticker, adj_close,
         row_number() OVER (PARTITION BY upper(ticker) ORDER BY date ASC NULLS LAST, adj_close ASC) AS rn
  FROM raw_prices WHERE adj_close IS NOT NULL
),
ret AS (
  SELECT *,
         adj_close / NULLIF(lag(adj_close) OVER w, 0) - 1 AS daily_return,
         lead(adj_close, 10) OVER w / NULLIF(adj_close, 0) - 1 AS future_return_10d,
         lead(date, 10) OVER w AS horizon_date
  FROM staged
  WINDOW w AS (PARTITION BY ticker ORDER BY rn)
),
feat AS (
  SELECT *,
         stddev_samp(daily_return) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vol_20,
         stddev_samp(daily_return) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS vol_30,
         stddev_samp(daily_return) OVER (w ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS vol_60,
         avg(adj_close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma_20,
         avg(adj_close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS ma_50,
         avg(adj_close) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS ma_200,
         max(adj_close) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rolling_peak
  FROM ret
  WINDOW w AS (PARTITION BY ticker ORDER BY rn)
),
ratios AS (
  SELECT *, adj_close / NULLIF(ma_50, 0) AS price_to_ma50, adj_close / NULLIF(ma_200, 0) AS price_to_ma200
  FROM feat
)
SELECT date, ticker, adj_close, rn, daily_return, vol_20, vol_30, vol_60, ma_20, ma_50, ma_200,
       price_to_ma50, price_to_ma200, future_return_10d, horizon_date,
       CAST(CASE WHEN future_return_10d < -0.05 THEN 1 ELSE 0 END AS INTEGER) AS risk_event,
       rolling_peak,
       adj_close / NULLIF(rolling_peak, 0) - 1 AS drawdown,
       CASE WHEN vol_30 > 0.03 THEN 'high_vol' WHEN vol_30 < 0.015 THEN 'low_vol' ELSE 'normal_vol' END AS vol_regime,
       CASE WHEN price_to_ma200 > 1 THEN 'uptrend' ELSE 'downtrend' END AS trend_regime,
       CASE WHEN vol_30 > 0.03 AND price_to_ma200 < 1 THEN 'risk_off'
            WHEN vol_30 < 0.015 AND price_to_ma200 > 1 THEN 'risk_on'
            ELSE 'neutral' END AS risk_signal
FROM ratios
