-- Top ten combinations with names, frequency, flare rate, mean probability and distinct count.
WITH parsed AS (
  SELECT prediction, probability,
         CASE WHEN json_type(CASE WHEN json_valid(triggers) THEN triggers END) = 'ARRAY'
              THEN from_json(triggers, '[{"trigger":"VARCHAR","severity":"VARCHAR","impact_score":"DOUBLE"}]') END AS t
  FROM prediction_log WHERE ts >= TIMESTAMPTZ '2025-12-02 00:00:00+00'
), named AS (
  SELECT prediction, probability, list_sort(list_distinct(list_transform(t, lambda x: x.trigger))) AS names FROM parsed
), g AS (
  SELECT names, array_to_string(names, ' + ') AS combination, count(*) AS frequency,
         avg(CASE WHEN prediction = 1 THEN 1.0 ELSE 0.0 END) AS flare_rate, avg(probability) AS average_probability
  FROM named WHERE len(names) >= 2 GROUP BY names
)
SELECT combination, names AS triggers, frequency::BIGINT AS frequency, flare_rate::DOUBLE AS flare_rate,
       average_probability::DOUBLE AS average_probability, (SELECT count(*) FROM g)::BIGINT AS total_combinations
FROM g ORDER BY frequency DESC, combination ASC LIMIT 10
