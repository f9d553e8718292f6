-- Expected prediction, risk and confidence of every logged row, and whether the stored values agree.
WITH parsed AS (
  SELECT id, prediction, probability AS p, confidence, risk_level,
         coalesce(CASE WHEN json_type(CASE WHEN json_valid(triggers) THEN triggers END) = 'ARRAY'
              THEN from_json(triggers, '[{"trigger":"VARCHAR","severity":"VARCHAR","impact_score":"DOUBLE"}]') END, []) AS t
  FROM prediction_log
), c AS (
  SELECT *, len(t)::INTEGER AS n, len(list_filter(t, lambda x: x.severity = 'high'))::INTEGER AS h,
         CASE WHEN p > 0.7 OR p < 0.3 THEN 0.85 ELSE 0.65 END::DOUBLE AS base
  FROM parsed
), e AS (
  SELECT *, (p > 0.5)::INTEGER AS prediction_expected,
         CASE WHEN p >= 0.6 THEN 'high' WHEN p >= 0.4 THEN 'moderate' ELSE 'low' END AS risk_expected,
         CASE WHEN n > 0 THEN least(0.95::DOUBLE, base + least(0.15::DOUBLE, 0.03::DOUBLE * n + 0.02::DOUBLE * h)) ELSE base END AS confidence_expected
  FROM c
)
SELECT id, n AS n_triggers, h AS n_high, prediction_expected, risk_expected, confidence_expected,
       coalesce(prediction = prediction_expected AND risk_level = risk_expected
                AND abs(confidence - confidence_expected) <= 1e-9, false) AS matches
FROM e
