-- Names fired by the seven-rule set on every logged feature document (missing -> rule default).
WITH r AS (SELECT * FROM trigger_rules WHERE rule_set = 'names_7'),
doc AS (
  SELECT id, CASE WHEN json_type(CASE WHEN json_valid(features) THEN features END) = 'OBJECT' THEN features END AS f
  FROM prediction_log
), v AS (
  SELECT doc.id, r.trigger, r.rule_no, r.op, r.value,
         coalesce(CASE WHEN json_type(doc.f, '$."' || r.feature || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       THEN json_extract(doc.f, '$."' || r.feature || '"')::DOUBLE END, r.missing_default) AS x
  FROM doc, r
)
SELECT id, trigger, rule_no::INTEGER AS rule_no FROM v
WHERE (op = 'lt' AND x < value) OR (op = 'gt' AND x > value) OR (op = 'gte' AND x >= value)
   OR (op = 'lte' AND x <= value) OR (op = 'eq' AND x = value)
