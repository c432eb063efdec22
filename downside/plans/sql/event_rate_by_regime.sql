-- Risk-event base rate per (volatility regime, trend regime).
SELECT s.vol_regime, s.trend_regime, count(*) AS "rows", sum(m.risk_event)::BIGINT AS events,
       sum(m.risk_event) / count(*) AS event_rate
FROM build_risk_signals s
JOIN build_model_dataset m ON s.date = m.date AND s.ticker = m.ticker
GROUP BY s.vol_regime, s.trend_regime
