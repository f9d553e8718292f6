-- Total importance per catalog category for the latest run with importances.
WITH latest AS (
  SELECT feature_importances AS fi FROM model_runs WHERE feature_importances IS NOT NULL
  ORDER BY trained_at DESC, run_id DESC LIMIT 1
), kv AS (
  SELECT k AS feature, json_extract(fi, '$."' || k || '"')::DOUBLE AS importance FROM latest, unnest(json_keys(fi)) AS t(k)
), c AS (
  SELECT kv.*, coalesce(fc.category, 'other') AS category FROM kv LEFT JOIN feature_catalog fc ON fc.feature = kv.feature
)
SELECT category, sum(importance) AS total_importance, count(*)::INTEGER AS n_features,
       arg_min(feature, (-importance, feature)) AS top_feature
FROM c GROUP BY category
