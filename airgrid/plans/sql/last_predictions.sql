WITH uniq AS (
  SELECT DISTINCT * FROM stored_predictions
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ts DESC) AS r FROM uniq
)
SELECT run_id, model, pollutant, site_code, ts, split, actual, predicted
FROM ranked WHERE r <= 500
