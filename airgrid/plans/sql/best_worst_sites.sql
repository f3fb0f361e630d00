WITH pairs AS (
  SELECT DISTINCT * FROM stored_predictions WHERE predicted IS NOT NULL AND split = 'holdout'
), scores AS (
  SELECT model, pollutant, site_code,
    avg(CASE WHEN actual > 0 THEN abs(actual - predicted) / actual END) AS mape
  FROM pairs GROUP BY model, pollutant, site_code
), ranked AS (
  SELECT model, pollutant, site_code, mape,
    row_number() OVER (PARTITION BY model, pollutant ORDER BY mape ASC, site_code ASC) AS best_rank,
    row_number() OVER (PARTITION BY model, pollutant ORDER BY mape DESC, site_code ASC) AS worst_rank
  FROM scores WHERE mape IS NOT NULL
)
SELECT model, pollutant, 'best' AS side, CAST(best_rank AS INTEGER) AS rank, site_code, mape,
       CAST(round_even(mape * 100, 2) AS VARCHAR) || '%' AS mape_text
FROM ranked WHERE best_rank <= 3
UNION ALL
SELECT model, pollutant, 'worst', CAST(worst_rank AS INTEGER), site_code, mape,
       CAST(round_even(mape * 100, 2) AS VARCHAR) || '%'
FROM ranked WHERE worst_rank <= 3
