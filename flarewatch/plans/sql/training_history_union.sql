-- Both history row shapes in one layout.
WITH n AS (
  SELECT *, coalesce(features,
                     CASE WHEN json_type(CASE WHEN json_valid(feature_importances) THEN feature_importances END) = 'OBJECT'
                          THEN list_sort(json_keys(feature_importances)) END,
                     []::VARCHAR[]) AS names
  FROM model_runs
)
SELECT run_id, trained_at, model_type, accuracy, f1_score, auc, training_samples, test_samples, total_samples,
       branch, status, CASE WHEN feature_importances IS NOT NULL THEN 'A' ELSE 'B' END AS shape,
       names AS feature_names, coalesce(n_features, len(names))::INTEGER AS n_features
FROM n
