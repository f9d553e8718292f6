-- Relative flare risk with and without each stored trigger over the 30-day window.
WITH w AS (
  SELECT prediction, triggers FROM prediction_log WHERE ts >= TIMESTAMPTZ '2025-12-02 00:00:00+00'
), tot AS (
  SELECT count(*) AS big_n, count_if(prediction = 1) AS big_f FROM w
), parsed AS (
  SELECT prediction,
         CASE WHEN json_type(CASE WHEN json_valid(triggers) THEN triggers END) = 'ARRAY'
              THEN from_json(triggers, '[{"trigger":"VARCHAR","severity":"VARCHAR","impact_score":"DOUBLE"}]') END AS t
  FROM w
), names AS (
  SELECT prediction, unnest(list_distinct(list_transform(t, lambda x: x.trigger))) AS trigger FROM parsed
), g AS (
  SELECT trigger, count(*) AS n, count_if(prediction = 1) AS f FROM names WHERE trigger IS NOT NULL GROUP BY trigger
)
SELECT trigger, n::BIGINT AS occurrences,
       (f / n)::DOUBLE AS flare_rate_present,
       CASE WHEN big_n > n THEN ((big_f - f) / (big_n - n))::DOUBLE ELSE 0.0 END AS flare_rate_absent,
       CASE WHEN big_n > n AND big_f > f THEN ((f / n) / ((big_f - f) / (big_n - n)))::DOUBLE ELSE 0.0 END AS relative_risk,
       CASE WHEN big_n > n AND big_f > f AND f::HUGEINT * (big_n - n) >= 2 * n::HUGEINT * (big_f - f) THEN 'Major Trigger'
            WHEN big_n > n AND big_f > f AND 2 * f::HUGEINT * (big_n - n) >= 3 * n::HUGEINT * (big_f - f) THEN 'Moderate Trigger'
            WHEN big_n > n AND big_f > f AND 5 * f::HUGEINT * (big_n - n) >= 6 * n::HUGEINT * (big_f - f) THEN 'Minor Trigger'
            ELSE 'Low Impact' END AS impact_category
FROM g, tot
