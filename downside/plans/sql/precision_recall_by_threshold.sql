-- Flagged rows, true positives, precision, recall and F1 of the stand-in score at cut-offs 0.1 to 0.9.
WITH t AS (SELECT CAST(k AS DOUBLE) / 10 AS threshold FROM range(1, 10) AS r(k)),
c AS (
  SELECT t.threshold,
         count(*) FILTER (WHERE s.risk_prob > t.threshold) AS flagged,
         count(*) FILTER (WHERE s.risk_prob > t.threshold AND s.label = 1) AS true_positives,
         count(*) FILTER (WHERE s.label = 1) AS pos
  FROM t, _stand_in_scores s GROUP BY t.threshold
),
pr AS (
  SELECT threshold, flagged, true_positives,
         CASE WHEN flagged = 0 THEN 0.0 ELSE true_positives / flagged END AS precision,
         CASE WHEN pos = 0 THEN 0.0 ELSE true_positives / pos END AS recall
  FROM c
)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pr
