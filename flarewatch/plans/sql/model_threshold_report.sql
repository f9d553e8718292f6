-- Five most important features of the latest run, with the primary rules on each.
WITH latest AS (
  SELECT * FROM model_runs WHERE feature_importances IS NOT NULL ORDER BY trained_at DESC, run_id DESC LIMIT 1
), kv AS (
  SELECT k AS feature, json_extract(feature_importances, '$."' || k || '"')::DOUBLE AS importance, run_id
  FROM latest, unnest(json_keys(feature_importances)) AS t(k)
), ranked AS (SELECT *, row_number() OVER (ORDER BY importance DESC, feature ASC)::INTEGER AS rank FROM kv)
SELECT rank, ranked.feature, importance, coalesce(c.category, 'other') AS category, r.trigger, r.op, r.value AS threshold,
       r.moderate, r.high, run_id
FROM ranked LEFT JOIN feature_catalog c ON c.feature = ranked.feature
LEFT JOIN trigger_rules r ON r.feature = ranked.feature AND r.rule_set = 'primary'
WHERE rank <= 5
