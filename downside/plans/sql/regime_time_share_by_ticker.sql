-- Per ticker, share of rows in each risk signal.
SELECT ticker, count(*) AS "rows",
       count(*) FILTER (WHERE risk_signal = 'risk_off') / count(*) AS share_risk_off,
       count(*) FILTER (WHERE risk_signal = 'neutral') / count(*) AS share_neutral,
       count(*) FILTER (WHERE risk_signal = 'risk_on') / count(*) AS share_risk_on
FROM build_risk_signals
WHERE ticker IS NOT NULL
GROUP BY ticker
