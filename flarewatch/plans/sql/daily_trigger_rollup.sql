-- Daily counts of each stored trigger over the whole log, on the UTC date of ts.
WITH parsed AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS date, prediction,
         CASE WHEN json_type(CASE WHEN json_valid(triggers) THEN triggers END) = 'ARRAY'
              THEN from_json(triggers, '[{"trigger":"VARCHAR","severity":"VARCHAR","impact_score":"DOUBLE"}]') END AS t
  FROM prediction_log
), el AS (SELECT date, prediction, unnest(t) AS e FROM parsed)
SELECT date, e.trigger AS trigger, count(*)::BIGINT AS count, count_if(e.severity = 'high')::BIGINT AS high_count,
       count_if(prediction = 1)::BIGINT AS flare_count
FROM el GROUP BY date, e.trigger
