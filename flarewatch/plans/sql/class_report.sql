-- Per-class precision, recall, F1 and support with macro and weighted averages.
WITH l AS (SELECT DISTINCT ON (row_id) row_id, inflammation FROM training_rows),
j AS (SELECT h.model_name, h.feature_set, h.score > 0.5 AS pred, l.inflammation = 1 AS pos
      FROM holdout_scores h JOIN l USING (row_id)),
c AS (
  SELECT model_name, feature_set, count_if(pred AND pos)::DOUBLE AS tp, count_if(pred AND NOT pos)::DOUBLE AS fp,
         count_if(NOT pred AND NOT pos)::DOUBLE AS tn, count_if(NOT pred AND pos)::DOUBLE AS fn
  FROM j GROUP BY ALL
), m AS (
  SELECT model_name, feature_set,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0,
         CASE WHEN 2 * tn + fn + fp > 0 THEN 2 * tn / (2 * tn + fn + fp) ELSE 0.0 END AS f0, tn + fp AS s0,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r1,
         CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1, tp + fn AS s1
  FROM c
)
SELECT model_name, feature_set, '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM m
UNION ALL SELECT model_name, feature_set, '1', p1, r1, f1, s1::BIGINT FROM m
UNION ALL SELECT model_name, feature_set, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, (s0 + s1)::BIGINT FROM m
UNION ALL SELECT model_name, feature_set, 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1),
       (f0 * s0 + f1 * s1) / (s0 + s1), (s0 + s1)::BIGINT FROM m
