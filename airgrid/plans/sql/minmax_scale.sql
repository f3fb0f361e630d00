-- uses: _features
SELECT site_code, ts, y,
  CASE WHEN max(y) OVER s = min(y) OVER s THEN 0.0 ELSE (y - min(y) OVER s) / (max(y) OVER s - min(y) OVER s) END AS y_scaled,
  min(y) OVER s AS min, max(y) OVER s AS max
FROM features WINDOW s AS (PARTITION BY site_code)
