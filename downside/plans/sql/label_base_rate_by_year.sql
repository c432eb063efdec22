-- Labelled rows, events, event rate and tickers of the model dataset per year.
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS "rows", sum(risk_event)::BIGINT AS events,
       sum(risk_event) / count(*) AS event_rate, count(DISTINCT ticker) AS tickers
FROM build_model_dataset
GROUP BY 1
