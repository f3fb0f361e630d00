WITH pairs AS (
  SELECT DISTINCT * FROM stored_predictions WHERE predicted IS NOT NULL
), parts AS (
  SELECT *, 'hour' AS part, hour(ts)::INTEGER AS value FROM pairs
  UNION ALL
  SELECT *, 'month' AS part, month(ts)::INTEGER AS value FROM pairs
)
SELECT model, pollutant, split, part, value,
  avg(abs(actual - predicted)) AS mae,
  avg((actual - predicted) * (actual - predicted)) AS mse,
  median(abs(actual - predicted)) AS mdae,
  CASE WHEN var_pop(actual) = 0
       THEN CASE WHEN avg((actual - predicted) * (actual - predicted)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - avg((actual - predicted) * (actual - predicted)) / var_pop(actual) END AS r2,
  avg(CASE WHEN actual > 0 THEN abs(actual - predicted) / actual END) AS mape,
  median(CASE WHEN actual > 0 THEN abs(actual - predicted) / actual END) AS mdape,
  avg(actual) AS mean,
  count(*)::BIGINT AS n
FROM parts
GROUP BY model, pollutant, split, part, value
