-- Per user, the five feature-derived triggers with the highest flare share over the window.
WITH r AS (SELECT * FROM trigger_rules WHERE rule_set = 'names_7'),
doc AS (
  SELECT id, user_id, prediction, CASE WHEN json_type(CASE WHEN json_valid(features) THEN features END) = 'OBJECT' THEN features END AS f
  FROM prediction_log WHERE ts >= TIMESTAMPTZ '2025-12-02 00:00:00+00'
), v AS (
  SELECT doc.user_id, doc.prediction, r.trigger, r.op, r.value,
         coalesce(CASE WHEN json_type(doc.f, '$."' || r.feature || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       THEN json_extract(doc.f, '$."' || r.feature || '"')::DOUBLE END, r.missing_default) AS x
  FROM doc, r
), g AS (
  SELECT user_id, trigger, count(*) AS count, avg(CASE WHEN prediction = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS flare_correlation
  FROM v WHERE (op = 'lt' AND x < value) OR (op = 'gt' AND x > value) OR (op = 'gte' AND x >= value)
     OR (op = 'lte' AND x <= value) OR (op = 'eq' AND x = value)
  GROUP BY user_id, trigger
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round_even(flare_correlation, 4) DESC, trigger ASC) AS rank
  FROM g
)
SELECT user_id, trigger, rank::INTEGER AS rank, count::BIGINT AS count, flare_correlation FROM ranked WHERE rank <= 5
