-- Complete model-dataset rows with the split, train weights and each row's label horizon date.
WITH f AS (
  SELECT date, ticker, adj_close, daily_return, vol_20, vol_30, vol_60, ma_20, ma_50, ma_200, price_to_ma50, price_to_ma200
  FROM _panel
),
l AS (
  SELECT date, ticker, risk_event, horizon_date FROM _panel WHERE future_return_10d IS NOT NULL
),
complete AS (
  SELECT f.*, l.risk_event, l.horizon_date
  FROM f JOIN l ON f.date = l.date AND f.ticker = l.ticker
  WHERE f.adj_close IS NOT NULL AND NOT isnan(f.adj_close)
    AND f.daily_return IS NOT NULL AND NOT isnan(f.daily_return)
    AND f.vol_20 IS NOT NULL AND NOT isnan(f.vol_20) AND f.vol_30 IS NOT NULL AND NOT isnan(f.vol_30)
    AND f.vol_60 IS NOT NULL AND NOT isnan(f.vol_60) AND f.ma_20 IS NOT NULL AND NOT isnan(f.ma_20)
    AND f.ma_50 IS NOT NULL AND NOT isnan(f.ma_50) AND f.ma_200 IS NOT NULL AND NOT isnan(f.ma_200)
    AND f.price_to_ma50 IS NOT NULL AND NOT isnan(f.price_to_ma50)
    AND f.price_to_ma200 IS NOT NULL AND NOT isnan(f.price_to_ma200)
),
listed AS (
  SELECT date, ticker,
         [daily_return, vol_20, vol_30, vol_60, ma_20, ma_50, ma_200, price_to_ma50, price_to_ma200] AS features,
         risk_event AS label, horizon_date
  FROM complete
),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY date, ticker, features, label) AS k, count(*) OVER () AS n FROM listed
),
split AS (
  SELECT date, ticker, features, label, horizon_date,
         CASE WHEN k > n - CAST(ceil(0.2 * n) AS BIGINT) THEN 'test' ELSE 'train' END AS split
  FROM numbered
),
classes AS (
  SELECT label, count(*) AS c, sum(count(*)) OVER () AS n_train, count(*) OVER () AS k
  FROM split WHERE split = 'train' GROUP BY label
)
SELECT s.date, s.ticker, s.features, s.label, s.split,
       CASE WHEN s.split = 'train' THEN CAST(c.n_train AS DOUBLE) / (c.k * c.c) END AS weight,
       s.horizon_date
FROM split s LEFT JOIN classes c ON s.label = c.label
