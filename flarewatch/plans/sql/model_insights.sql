-- The latest run's five most important features, each with the first primary rule on it.
WITH latest AS (
  SELECT * FROM model_runs WHERE feature_importances IS NOT NULL ORDER BY trained_at DESC, run_id DESC LIMIT 1
), kv AS (
  SELECT k AS feature, json_extract(feature_importances, '$."' || k || '"')::DOUBLE AS importance, latest.* EXCLUDE (features)
  FROM latest, unnest(json_keys(feature_importances)) AS t(k)
), ranked AS (SELECT *, row_number() OVER (ORDER BY importance DESC, feature ASC)::INTEGER AS rank FROM kv
), first_rule AS (
  SELECT feature, trigger, value,
         CASE op WHEN 'lt' THEN '<' WHEN 'gt' THEN '>' WHEN 'gte' THEN '>=' WHEN 'lte' THEN '<=' WHEN 'eq' THEN '=' END AS sign
  FROM trigger_rules WHERE rule_set = 'primary'
  QUALIFY row_number() OVER (PARTITION BY feature ORDER BY rule_no, rule_id) = 1
)
SELECT rank, r.feature, importance, coalesce(c.category, 'other') AS category, coalesce(f.trigger, 'Unknown') AS trigger_name,
       coalesce(f.sign || ' ' || regexp_replace(f.value::VARCHAR, '\.0$', ''), 'N/A') AS activation_threshold, c.unit,
       run_id, trained_at, model_type, accuracy, auc, f1_score, coalesce(n_features, 0) AS total_features
FROM ranked r LEFT JOIN feature_catalog c ON c.feature = r.feature LEFT JOIN first_rule f ON f.feature = r.feature
WHERE rank <= 5
