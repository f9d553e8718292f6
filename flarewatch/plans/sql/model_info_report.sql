-- Latest run's metrics with its five most important features.
WITH latest AS (
  SELECT * FROM model_runs WHERE feature_importances IS NOT NULL ORDER BY trained_at DESC, run_id DESC LIMIT 1
), kv AS (
  SELECT k AS feature, json_extract(feature_importances, '$."' || k || '"')::DOUBLE AS importance,
         run_id, model_type, accuracy, f1_score, auc
  FROM latest, unnest(json_keys(feature_importances)) AS t(k)
), ranked AS (SELECT *, row_number() OVER (ORDER BY importance DESC, feature ASC)::INTEGER AS rank FROM kv)
SELECT rank, ranked.feature, importance, coalesce(c.category, 'other') AS category, c.trigger,
       run_id, model_type, accuracy, f1_score, auc
FROM ranked LEFT JOIN feature_catalog c ON c.feature = ranked.feature
WHERE rank <= 5
