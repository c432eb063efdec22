-- A fixed stand-in score per test row and its strict 0.5 cut.
WITH s AS (
  SELECT date, ticker, least(1.0, greatest(0.0, 0.5 - 10 * features[1])) AS risk_prob
  FROM training_matrix WHERE split = 'test'
)
SELECT date, ticker, risk_prob, CAST(CASE WHEN risk_prob > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS risk_pred FROM s
