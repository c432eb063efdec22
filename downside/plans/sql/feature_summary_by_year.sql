-- Per year and model feature: count, mean, sample deviation and range over training-matrix rows.
WITH long AS (
  SELECT CAST(year(date) AS INTEGER) AS year, f.i AS i, features[f.i] AS v
  FROM training_matrix, range(1, 10) AS f(i)
),
names AS (
  SELECT * FROM (VALUES (1, 'daily_return'), (2, 'vol_20'), (3, 'vol_30'), (4, 'vol_60'), (5, 'ma_20'),
                        (6, 'ma_50'), (7, 'ma_200'), (8, 'price_to_ma50'), (9, 'price_to_ma200')) AS t(i, feature)
)
SELECT year, feature, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min_value, max(v) AS max_value
FROM long JOIN names USING (i)
GROUP BY year, feature
