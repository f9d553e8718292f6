-- Per stored trigger name over the 30-day window: frequency, severities, flare share.
WITH w AS (
  SELECT prediction, triggers FROM prediction_log WHERE ts >= TIMESTAMPTZ '2025-12-02 00:00:00+00'
), parsed AS (
  SELECT prediction,
         CASE WHEN json_type(CASE WHEN json_valid(triggers) THEN triggers END) = 'ARRAY'
              THEN from_json(triggers, '[{"trigger":"VARCHAR","severity":"VARCHAR","impact_score":"DOUBLE"}]') END AS t
  FROM w
), el AS (SELECT prediction, unnest(t) AS e FROM parsed)
SELECT e.trigger AS trigger,
       count(*)::BIGINT AS count,
       (count(*) / (SELECT count(*) FROM w))::DOUBLE AS frequency,
       count_if(e.severity = 'high')::BIGINT AS high_count,
       count_if(e.severity = 'moderate')::BIGINT AS moderate_count,
       count_if(e.severity = 'low')::BIGINT AS low_count,
       avg(CASE WHEN prediction = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS flare_correlation
FROM el GROUP BY e.trigger
ORDER BY count DESC, trigger ASC
