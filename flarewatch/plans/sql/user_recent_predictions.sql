-- Each user's fifteen latest windowed predictions with pain score and seven-rule trigger names.
WITH r AS (SELECT * FROM trigger_rules WHERE rule_set = 'names_7'),
ranked AS (
  SELECT user_id, id, ts, prediction, confidence,
         CASE WHEN json_type(CASE WHEN json_valid(features) THEN features END) = 'OBJECT' THEN features END AS f,
         row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, id DESC) AS position
  FROM prediction_log WHERE ts >= TIMESTAMPTZ '2025-12-02 00:00:00+00'
), kept AS (SELECT * FROM ranked WHERE position <= 15),
v AS (
  SELECT kept.id, r.trigger, r.rule_no, r.op, r.value,
         coalesce(CASE WHEN json_type(kept.f, '$."' || r.feature || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       THEN json_extract(kept.f, '$."' || r.feature || '"')::DOUBLE END, r.missing_default) AS x
  FROM kept, r
), names AS (
  SELECT id, list(trigger ORDER BY rule_no) AS trigger_names FROM v
  WHERE (op = 'lt' AND x < value) OR (op = 'gt' AND x > value) OR (op = 'gte' AND x >= value)
     OR (op = 'lte' AND x <= value) OR (op = 'eq' AND x = value)
  GROUP BY id
)
SELECT kept.user_id, kept.position::INTEGER AS position, kept.id, kept.ts, kept.prediction, kept.confidence,
       coalesce(CASE WHEN json_type(kept.f, '$.current_pain_score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     THEN trunc(json_extract(kept.f, '$.current_pain_score')::DOUBLE)::INTEGER END, 0) AS pain_score,
       coalesce(names.trigger_names, []::VARCHAR[]) AS trigger_names
FROM kept LEFT JOIN names USING (id)
