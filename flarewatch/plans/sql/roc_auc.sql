-- Exact ROC AUC per model kind and feature set by brute-force pair counting (ties one half).
WITH l AS (SELECT DISTINCT ON (row_id) row_id, inflammation FROM training_rows),
j AS (SELECT h.model_name, h.feature_set, h.score, l.inflammation AS y FROM holdout_scores h JOIN l USING (row_id)),
n AS (SELECT model_name, feature_set, count_if(y = 1) AS n_pos, count_if(y = 0) AS n_neg FROM j GROUP BY ALL),
pairs AS (
  SELECT p.model_name, p.feature_set,
         sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END) AS hits
  FROM j p JOIN j q ON p.model_name = q.model_name AND p.feature_set = q.feature_set AND p.y = 1 AND q.y = 0
  GROUP BY ALL
)
SELECT n.model_name, n.feature_set, n.n_pos::BIGINT AS n_pos, n.n_neg::BIGINT AS n_neg,
       CASE WHEN n.n_pos > 0 AND n.n_neg > 0 THEN (pairs.hits / (n.n_pos * n.n_neg))::DOUBLE END AS auc
FROM n LEFT JOIN pairs USING (model_name, feature_set)
