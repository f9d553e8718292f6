-- Confusion counts and metrics per model kind and feature set (predicted 1 iff score > 0.5).
WITH l AS (SELECT DISTINCT ON (row_id) row_id, inflammation FROM training_rows),
j AS (SELECT h.model_name, h.feature_set, h.score > 0.5 AS pred, l.inflammation = 1 AS pos
      FROM holdout_scores h JOIN l USING (row_id)),
c AS (
  SELECT model_name, feature_set, count_if(pred AND pos) AS tp, count_if(pred AND NOT pos) AS fp,
         count_if(NOT pred AND NOT pos) AS tn, count_if(NOT pred AND pos) AS fn
  FROM j GROUP BY ALL
)
SELECT model_name, feature_set, tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn,
       CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) ELSE 0.0 END::DOUBLE AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END::DOUBLE AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END::DOUBLE AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END::DOUBLE AS f1
FROM c
