-- Consecutive-row risk signal moves per ticker, counted, with the share per origin signal.
WITH pairs AS (
  SELECT lag(risk_signal) OVER (PARTITION BY ticker ORDER BY rn) AS from_signal, risk_signal AS to_signal, date, ticker
  FROM _panel
),
counted AS (
  SELECT from_signal, to_signal, count(*) AS transitions
  FROM pairs
  WHERE date IS NOT NULL AND ticker IS NOT NULL AND from_signal IS NOT NULL
  GROUP BY 1, 2
)
SELECT from_signal, to_signal, transitions,
       transitions / sum(transitions) OVER (PARTITION BY from_signal) AS share
FROM counted
