-- uses: _chain
SELECT site_code, ts, CAST(ts AS DATE) AS date, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
  CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS weekday, parameter_name, poc,
  CASE parameter_name WHEN 'Barometric pressure' THEN value * 100.0
                      WHEN 'Outdoor Temperature' THEN (value - 32.0) * 5.0 / 9.0
                      WHEN 'Wind Speed - Resultant' THEN value * 0.5144
                      ELSE value END AS value
FROM valid
