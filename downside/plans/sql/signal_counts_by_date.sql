-- Per date, stocks in each risk signal and volatility regime.
SELECT date, count(*) AS stocks,
       count(*) FILTER (WHERE risk_signal = 'risk_off') AS risk_off,
       count(*) FILTER (WHERE risk_signal = 'neutral') AS neutral,
       count(*) FILTER (WHERE risk_signal = 'risk_on') AS risk_on,
       count(*) FILTER (WHERE vol_regime = 'high_vol') AS high_vol,
       count(*) FILTER (WHERE vol_regime = 'normal_vol') AS normal_vol,
       count(*) FILTER (WHERE vol_regime = 'low_vol') AS low_vol,
       count(*) FILTER (WHERE risk_signal = 'risk_off') / count(*) AS share_risk_off
FROM build_risk_signals
WHERE date IS NOT NULL
GROUP BY date
