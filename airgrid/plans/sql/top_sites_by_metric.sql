WITH pairs AS (
  SELECT DISTINCT * FROM stored_predictions WHERE predicted IS NOT NULL AND split = 'holdout'
), scores AS (
  SELECT model, pollutant, site_code,
    CASE WHEN var_pop(actual) = 0
         THEN CASE WHEN avg((actual - predicted) * (actual - predicted)) = 0 THEN 1.0 ELSE 0.0 END
         ELSE 1 - avg((actual - predicted) * (actual - predicted)) / var_pop(actual) END AS r2
  FROM pairs GROUP BY model, pollutant, site_code
), ranked AS (
  SELECT model, pollutant, site_code, r2,
    row_number() OVER (PARTITION BY model, pollutant ORDER BY r2 DESC, site_code ASC) AS rnk
  FROM scores WHERE r2 IS NOT NULL
)
SELECT model, pollutant, CAST(rnk AS INTEGER) AS rank, site_code, r2 AS value
FROM ranked WHERE rnk <= 10
