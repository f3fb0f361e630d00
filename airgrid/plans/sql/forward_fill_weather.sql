-- uses: _chain
SELECT site_code, ts,
  last_value(wind_dir IGNORE NULLS) OVER w AS wind_dir,
  last_value(wind_speed IGNORE NULLS) OVER w AS wind_speed,
  last_value(temperature IGNORE NULLS) OVER w AS temperature,
  last_value(pressure IGNORE NULLS) OVER w AS pressure,
  last_value(rel_hum IGNORE NULLS) OVER w AS rel_hum
FROM joined WINDOW w AS (PARTITION BY site_code ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
