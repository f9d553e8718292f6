-- Latest run's features ranked by importance, with catalog descriptions.
WITH latest AS (
  SELECT feature_importances AS fi FROM model_runs WHERE feature_importances IS NOT NULL
  ORDER BY trained_at DESC, run_id DESC LIMIT 1
), kv AS (
  SELECT k AS feature, json_extract(fi, '$."' || k || '"')::DOUBLE AS importance FROM latest, unnest(json_keys(fi)) AS t(k)
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY importance DESC, feature ASC)::INTEGER AS rank FROM kv
)
SELECT rank, ranked.feature, importance, coalesce(c.category, 'other') AS category, c.unit,
       coalesce(c.description, 'No description') AS description, rank <= 5 AS top5
FROM ranked LEFT JOIN feature_catalog c ON c.feature = ranked.feature
