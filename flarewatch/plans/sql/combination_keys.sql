-- Canonical combination key of each windowed prediction with two or more distinct triggers.
WITH parsed AS (
  SELECT id,
         CASE WHEN json_type(CASE WHEN json_valid(triggers) THEN triggers END) = 'ARRAY'
              THEN from_json(triggers, '[{"trigger":"VARCHAR","severity":"VARCHAR","impact_score":"DOUBLE"}]') END AS t
  FROM prediction_log WHERE ts >= TIMESTAMPTZ '2025-12-02 00:00:00+00'
), named AS (SELECT id, list_sort(list_distinct(list_transform(t, lambda x: x.trigger))) AS names FROM parsed)
SELECT id, array_to_string(names, ' + ') AS combination, len(names)::INTEGER AS n_triggers
FROM named WHERE len(names) >= 2
