WITH pairs AS (
  SELECT DISTINCT * FROM stored_predictions WHERE predicted IS NOT NULL
), daily AS (
  SELECT model, pollutant, site_code, split, CAST(ts AS DATE) AS d,
         avg(actual) AS ya, avg(predicted) AS pa
  FROM pairs GROUP BY ALL
)
SELECT model, pollutant, site_code, split,
  count(*)::BIGINT AS days,
  median(CASE WHEN ya > 0 THEN abs(ya - pa) / ya END) AS daily_mdape
FROM daily
GROUP BY model, pollutant, site_code, split
