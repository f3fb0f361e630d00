-- uses: _features
, sp AS (
  SELECT site_code, ts, y_scaled, y_24h,
    CASE WHEN row_number() OVER w > floor(0.9 * count(*) OVER (PARTITION BY site_code)) THEN 'holdout'
         WHEN row_number() OVER w <= floor(0.8 * count(*) OVER (PARTITION BY site_code)) THEN 'train'
         ELSE 'validation' END AS split
  FROM features WINDOW w AS (PARTITION BY site_code ORDER BY ts)
), pr AS (
  SELECT site_code, split, y_scaled AS y,
    CASE WHEN max(y_24h) OVER g = min(y_24h) OVER g THEN 0.0
         ELSE (y_24h - min(y_24h) OVER g) / (max(y_24h) OVER g - min(y_24h) OVER g) END AS p
  FROM sp WHERE split IN ('validation', 'holdout') WINDOW g AS (PARTITION BY site_code, split)
)
SELECT site_code, split, avg(abs(y - p)) AS mae, avg((y - p) * (y - p)) AS mse, median(abs(y - p)) AS mdae,
  CASE WHEN var_pop(y) = 0 THEN CASE WHEN avg((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2,
  avg(CASE WHEN y > 0 THEN abs(y - p) / y END) AS mape, median(CASE WHEN y > 0 THEN abs(y - p) / y END) AS mdape,
  avg(y) AS mean, count(*)::BIGINT AS n
FROM pr GROUP BY site_code, split
