-- Test rows with label and the fixed stand-in score and prediction.
WITH s AS (
  SELECT date, ticker, label, least(1.0, greatest(0.0, 0.5 - 10 * features[1])) AS risk_prob
  FROM training_matrix WHERE split = 'test'
)
SELECT *, CASE WHEN risk_prob > 0.5 THEN 1 ELSE 0 END AS risk_pred FROM s
