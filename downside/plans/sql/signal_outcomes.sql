-- Event rate and mean ten-row forward return per stock risk signal.
SELECT s.risk_signal, count(*) AS "rows", sum(l.risk_event)::BIGINT AS events,
       sum(l.risk_event) / count(*) AS event_rate, avg(l.future_return_10d) AS mean_forward_return
FROM build_risk_signals s
JOIN build_risk_labels l ON s.date = l.date AND s.ticker = l.ticker
WHERE l.future_return_10d IS NOT NULL AND NOT isnan(l.future_return_10d)
GROUP BY s.risk_signal
