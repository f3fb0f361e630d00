WITH pairs AS (
  SELECT DISTINCT * FROM stored_predictions WHERE predicted IS NOT NULL AND split = 'holdout'
), scores AS (
  SELECT model, pollutant, site_code, avg(abs(actual - predicted)) AS mae
  FROM pairs GROUP BY model, pollutant, site_code
), best AS (
  SELECT pollutant, site_code, model AS best_model, mae AS best_mae,
    row_number() OVER (PARTITION BY pollutant, site_code ORDER BY mae ASC, model ASC) AS r
  FROM scores WHERE mae IS NOT NULL
), base AS (
  SELECT pollutant, site_code, mae AS persistence_mae FROM scores WHERE model = 'persistence'
)
SELECT b.pollutant, b.site_code, b.best_model, b.best_mae, p.persistence_mae,
  CASE WHEN p.persistence_mae IS NOT NULL AND p.persistence_mae <> 0
       THEN 1 - b.best_mae / p.persistence_mae END AS skill
FROM best b LEFT JOIN base p ON b.pollutant = p.pollutant AND b.site_code = p.site_code
WHERE b.r = 1
