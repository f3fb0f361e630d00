-- uses: _chain
SELECT CAST(ts AS DATE) AS date, count(*)::BIGINT AS n, avg(wind_dir) AS wind_dir, avg(wind_speed) AS wind_speed,
  avg(temperature) AS temperature, avg(pressure) AS pressure, avg(rel_hum) AS rel_hum, avg(value) AS value
FROM clip GROUP BY CAST(ts AS DATE)
