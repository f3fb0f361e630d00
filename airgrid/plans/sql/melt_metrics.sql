WITH pairs AS (
  SELECT DISTINCT * FROM stored_predictions WHERE predicted IS NOT NULL
), scores AS (
  SELECT model, pollutant, site_code, split,
    avg(abs(actual - predicted)) AS mae,
    median(abs(actual - predicted)) AS mdae,
    CASE WHEN var_pop(actual) = 0
         THEN CASE WHEN avg((actual - predicted) * (actual - predicted)) = 0 THEN 1.0 ELSE 0.0 END
         ELSE 1 - avg((actual - predicted) * (actual - predicted)) / var_pop(actual) END AS r2
  FROM pairs GROUP BY model, pollutant, site_code, split
)
SELECT model, pollutant, site_code, split, 'mae' AS metric, mae AS value FROM scores
UNION ALL
SELECT model, pollutant, site_code, split, 'mdae', mdae FROM scores
UNION ALL
SELECT model, pollutant, site_code, split, 'r2', r2 FROM scores
