-- The model comparison in exported CSV layout (feature counts: combined 11, separate 12).
WITH l AS (SELECT DISTINCT ON (row_id) row_id, inflammation FROM training_rows),
j AS (SELECT h.model_name, h.feature_set, h.score, l.inflammation AS y FROM holdout_scores h JOIN l USING (row_id)),
c AS (
  SELECT model_name, feature_set, count(*) AS n,
         count_if(score > 0.5 AND y = 1) AS tp, count_if(score > 0.5 AND y = 0) AS fp,
         count_if(score <= 0.5 AND y = 0) AS tn, count_if(score <= 0.5 AND y = 1) AS fn
  FROM j GROUP BY ALL
), pairs AS (
  SELECT p.model_name, p.feature_set,
         sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END) AS hits
  FROM j p JOIN j q ON p.model_name = q.model_name AND p.feature_set = q.feature_set AND p.y = 1 AND q.y = 0
  GROUP BY ALL
)
, m AS (
SELECT c.model_name, c.feature_set, n::BIGINT AS n,
       ((tp + tn) / n)::DOUBLE AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END::DOUBLE AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END::DOUBLE AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END::DOUBLE AS f1,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (pairs.hits / ((tp + fn) * (tn + fp)))::DOUBLE END AS auc
FROM c LEFT JOIN pairs USING (model_name, feature_set)
)
SELECT model_name AS Model, feature_set AS Type,
       (CASE feature_set WHEN 'combined' THEN 11 WHEN 'separate' THEN 12 END)::INTEGER AS Features,
       accuracy AS Accuracy, precision AS Precision, recall AS Recall, f1 AS F1, auc AS AUC
FROM m
