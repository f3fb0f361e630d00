-- uses: _features
SELECT site_code, ts,
  CASE WHEN stddev_pop(wind_dir) OVER s = 0 THEN 0.0 ELSE (wind_dir - avg(wind_dir) OVER s) / stddev_pop(wind_dir) OVER s END AS wind_dir,
  CASE WHEN stddev_pop(wind_speed) OVER s = 0 THEN 0.0 ELSE (wind_speed - avg(wind_speed) OVER s) / stddev_pop(wind_speed) OVER s END AS wind_speed,
  CASE WHEN stddev_pop(temperature) OVER s = 0 THEN 0.0 ELSE (temperature - avg(temperature) OVER s) / stddev_pop(temperature) OVER s END AS temperature,
  CASE WHEN stddev_pop(pressure) OVER s = 0 THEN 0.0 ELSE (pressure - avg(pressure) OVER s) / stddev_pop(pressure) OVER s END AS pressure,
  CASE WHEN stddev_pop(rel_hum) OVER s = 0 THEN 0.0 ELSE (rel_hum - avg(rel_hum) OVER s) / stddev_pop(rel_hum) OVER s END AS rel_hum
FROM features WINDOW s AS (PARTITION BY site_code)
