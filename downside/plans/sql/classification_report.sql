-- Per-class precision, recall, F1 and support of the stand-in predictions, with accuracy and averages.
WITH cm AS (
  SELECT count(*) FILTER (WHERE label = 1 AND risk_pred = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND risk_pred = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND risk_pred = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND risk_pred = 0) AS tn
  FROM _stand_in_scores
),
m AS (
  SELECT *,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
         CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
         tp + fn AS s1, tn + fp AS s0, tp + fp + fn + tn AS total
  FROM cm
),
f AS (
  SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1_1,
            CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f1_0,
            CASE WHEN total = 0 THEN 0.0 ELSE (tp + tn) / total END AS acc
  FROM m
)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1_1, s1 FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, total FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN total = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / total END,
  CASE WHEN total = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / total END,
  CASE WHEN total = 0 THEN 0.0 ELSE (f1_0 * s0 + f1_1 * s1) / total END, total FROM f
