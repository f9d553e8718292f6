-- Ten most frequent combinations of two or more distinct stored trigger names.
WITH parsed AS (
  SELECT prediction,
         CASE WHEN json_type(CASE WHEN json_valid(triggers) THEN triggers END) = 'ARRAY'
              THEN from_json(triggers, '[{"trigger":"VARCHAR","severity":"VARCHAR","impact_score":"DOUBLE"}]') END AS t
  FROM prediction_log WHERE ts >= TIMESTAMPTZ '2025-12-02 00:00:00+00'
), named AS (
  SELECT prediction, list_sort(list_distinct(list_transform(t, lambda x: x.trigger))) AS names FROM parsed
)
SELECT array_to_string(names, ' + ') AS combination,
       count(*)::BIGINT AS count,
       avg(CASE WHEN prediction = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS flare_rate
FROM named WHERE len(names) >= 2
GROUP BY names
ORDER BY count DESC, combination ASC
LIMIT 10
