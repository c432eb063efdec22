-- Per trimmed upper-case ticker: rows, missing and bad prices, repeated keys, date range, raw spellings.
SELECT upper(trim(ticker, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) AS ticker,
       count(*) AS "rows",
       count(*) FILTER (WHERE adj_close IS NULL) AS null_prices,
       count(*) FILTER (WHERE isnan(adj_close)) AS nan_prices,
       count(*) FILTER (WHERE adj_close <= 0 AND NOT isnan(adj_close)) AS non_positive,
       count(*) FILTER (WHERE date IS NULL) AS null_dates,
       count(*) - count(*) FILTER (WHERE date IS NULL) - count(DISTINCT date) AS repeated_keys,
       min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT ticker) AS variants
FROM raw_prices
GROUP BY 1
