-- Per landing date, rows landed more than three calendar days after their trading date.
WITH lagged AS (
  SELECT CAST(loaded_at AS DATE) AS load_date, ticker, CAST(loaded_at AS DATE) - date AS lag
  FROM raw_prices WHERE date IS NOT NULL
)
SELECT load_date, count(*) AS late_rows, CAST(max(lag) AS INTEGER) AS max_lag_days, count(DISTINCT ticker) AS tickers
FROM lagged WHERE lag > 3
GROUP BY load_date
