-- uses: _chain
, pairs AS (
  SELECT a.site_code, a.value AS y, b.value AS p FROM ds a JOIN ds b ON a.site_code = b.site_code AND b.ts = a.ts - INTERVAL 1 DAY
)
SELECT site_code, avg(abs(y - p)) AS mae, avg((y - p) * (y - p)) AS mse, median(abs(y - p)) AS mdae,
  CASE WHEN var_pop(y) = 0 THEN CASE WHEN avg((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2,
  avg(CASE WHEN y > 0 THEN abs(y - p) / y END) AS mape, median(CASE WHEN y > 0 THEN abs(y - p) / y END) AS mdape,
  avg(y) AS mean, count(*)::BIGINT AS n
FROM pairs GROUP BY site_code
