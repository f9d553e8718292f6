-- Five feature-derived triggers (seven-rule set) with the highest flare share over the window.
WITH r AS (SELECT * FROM trigger_rules WHERE rule_set = 'names_7'),
doc AS (
  SELECT id, prediction, CASE WHEN json_type(CASE WHEN json_valid(features) THEN features END) = 'OBJECT' THEN features END AS f
  FROM prediction_log WHERE ts >= TIMESTAMPTZ '2025-12-02 00:00:00+00'
), v AS (
  SELECT doc.id, doc.prediction, r.trigger, r.op, r.value,
         coalesce(CASE WHEN json_type(doc.f, '$."' || r.feature || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       THEN json_extract(doc.f, '$."' || r.feature || '"')::DOUBLE END, r.missing_default) AS x
  FROM doc, r
), hit AS (
  SELECT * FROM v WHERE (op = 'lt' AND x < value) OR (op = 'gt' AND x > value) OR (op = 'gte' AND x >= value)
     OR (op = 'lte' AND x <= value) OR (op = 'eq' AND x = value)
)
SELECT trigger, count(*)::BIGINT AS count, avg(CASE WHEN prediction = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS flare_correlation
FROM hit GROUP BY trigger
ORDER BY round_even(avg(CASE WHEN prediction = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE, 4) DESC, trigger ASC
LIMIT 5
