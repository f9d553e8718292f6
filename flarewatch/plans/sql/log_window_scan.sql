-- Columns analytics need over the 30-day window.
SELECT id, ts, user_id, prediction, risk_level, confidence, triggers
FROM prediction_log WHERE ts >= TIMESTAMPTZ '2025-12-02 00:00:00+00'
