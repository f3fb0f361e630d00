WITH keyed AS (
  SELECT *,
    CASE WHEN (regexp_full_match(date_local, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               OR regexp_full_match(date_local, '[0-9]{4}/[0-9]{2}/[0-9]{2}'))
              AND regexp_full_match(time_local, '[0-9]{2}:[0-9]{2}')
         THEN try_strptime(replace(date_local, '/', '-') || ' ' || time_local, '%Y-%m-%d %H:%M') END AS ts,
    state_name || '_' || county_name || '_' || CAST(site_num AS VARCHAR) || '.0' AS site_code,
    regexp_extract(split_part(source_file, '.', 1), '^hourly_(.+)_[^_]*$', 1) AS file_group,
    TRY_CAST(regexp_extract(split_part(source_file, '.', 1), '_([0-9]+)$', 1) AS INTEGER) AS year,
    CASE WHEN isnan(sample_measurement) THEN NULL ELSE sample_measurement END AS value
  FROM hourly_readings
), valid AS (
  SELECT * FROM keyed WHERE ts IS NOT NULL AND site_code IS NOT NULL
), listed AS (
  SELECT * FROM valid WHERE site_code IN (SELECT site_code FROM site_allowlist)
), wide AS (
  SELECT file_group, year, site_code, ts,
    avg(value) FILTER (WHERE parameter_name = 'Wind Direction - Resultant') AS wind_dir,
    avg(value) FILTER (WHERE parameter_name = 'Wind Speed - Resultant') AS wind_speed,
    avg(value) FILTER (WHERE parameter_name = 'Outdoor Temperature') AS temperature,
    avg(value) FILTER (WHERE parameter_name = 'Barometric pressure') AS pressure,
    avg(value) FILTER (WHERE parameter_name = 'Relative Humidity ') AS rel_hum,
    avg(value) FILTER (WHERE parameter_name = 'Dew Point') AS dew_point,
    avg(value) FILTER (WHERE parameter_name = 'PM2.5 - Local Conditions') AS pm25,
    avg(value) FILTER (WHERE parameter_name = 'Ozone') AS ozone,
    avg(value) FILTER (WHERE parameter_name = 'Nitrogen dioxide (NO2)') AS no2,
    avg(value) FILTER (WHERE parameter_name = 'Carbon monoxide') AS co,
    avg(value) FILTER (WHERE parameter_name = 'Sulfur dioxide') AS so2,
    avg(value) FILTER (WHERE parameter_name = 'PM10 Total 0-10um STP') AS pm10,
    avg(value) FILTER (WHERE parameter_name = 'Acceptable PM2.5 AQI & Speciation Mass') AS pm25_nonref,
    avg(value) FILTER (WHERE parameter_name = 'Sulfate PM2.5 LC') AS sulfate,
    avg(value) FILTER (WHERE parameter_name = 'Total Nitrate PM2.5 LC') AS nitrate
  FROM listed GROUP BY file_group, year, site_code, ts
), covered AS (
  SELECT file_group, year, site_code FROM wide GROUP BY ALL HAVING count(*) > 7888
), ingested AS (
  SELECT w.file_group, w.year, w.site_code, w.ts, wind_dir, wind_speed, temperature, pressure, rel_hum, dew_point, pm25, ozone, no2, co, so2, pm10, pm25_nonref, sulfate, nitrate
  FROM wide w JOIN covered c ON w.file_group = c.file_group AND w.year = c.year AND w.site_code = c.site_code
), joined AS (
  SELECT w.site_code, w.ts, w.wind_dir, w.wind_speed * 0.5144 AS wind_speed,
         (t.temperature - 32.0) * 5.0 / 9.0 AS temperature, p.pressure * 100.0 AS pressure,
         r.rel_hum, r.dew_point
  FROM (SELECT * FROM ingested WHERE file_group = 'WIND') w
  JOIN (SELECT * FROM ingested WHERE file_group = 'TEMP') t ON w.site_code = t.site_code AND w.ts = t.ts
  JOIN (SELECT * FROM ingested WHERE file_group = 'PRESS') p ON w.site_code = p.site_code AND w.ts = p.ts
  JOIN (SELECT * FROM ingested WHERE file_group = 'RH_DP') r ON w.site_code = r.site_code AND w.ts = r.ts
), complete AS (
  SELECT * FROM joined
  WHERE wind_dir IS NOT NULL AND wind_speed IS NOT NULL AND temperature IS NOT NULL
    AND pressure IS NOT NULL AND rel_hum IS NOT NULL
), excluded AS (
  SELECT * FROM complete c
  WHERE NOT EXISTS (SELECT 1 FROM exclusion_rules e
                    WHERE e.site_code = c.site_code AND e.year = year(c.ts) AND e.month = month(c.ts))
), weather AS (
  SELECT site_code, ts, wind_dir, wind_speed, temperature, pressure, rel_hum
  FROM excluded WHERE pressure >= 72500 AND wind_speed <= 92.5
), pol AS (
  SELECT '88101' AS pollutant, site_code, ts, pm25 AS value FROM ingested WHERE file_group = '88101' AND pm25 IS NOT NULL
  UNION ALL SELECT '88502', site_code, ts, pm25_nonref FROM ingested WHERE file_group = '88502' AND pm25_nonref IS NOT NULL
  UNION ALL SELECT '81102', site_code, ts, pm10 FROM ingested WHERE file_group = '81102' AND pm10 IS NOT NULL
  UNION ALL SELECT 'SPEC', site_code, ts, nitrate FROM ingested WHERE file_group = 'SPEC' AND nitrate IS NOT NULL AND sulfate IS NOT NULL
  UNION ALL SELECT '44201', site_code, ts, ozone FROM ingested WHERE file_group = '44201' AND ozone IS NOT NULL
  UNION ALL SELECT '42401', site_code, ts, so2 FROM ingested WHERE file_group = '42401' AND so2 IS NOT NULL
  UNION ALL SELECT '42101', site_code, ts, co FROM ingested WHERE file_group = '42101' AND co IS NOT NULL
  UNION ALL SELECT '42602', site_code, ts, no2 FROM ingested WHERE file_group = '42602' AND no2 IS NOT NULL
), attached AS (
  SELECT p.pollutant, w.site_code, w.ts, w.wind_dir, w.wind_speed, w.temperature, w.pressure, w.rel_hum, p.value
  FROM weather w JOIN pol p ON w.site_code = p.site_code AND w.ts = p.ts
), present_years AS (
  SELECT pollutant, site_code, year(ts) AS y, count(*) AS rows FROM attached
  WHERE year(ts) BETWEEN 2010 AND 2017 GROUP BY ALL
), islands AS (
  SELECT *, y - row_number() OVER (PARTITION BY pollutant, site_code ORDER BY y) AS g FROM present_years
), runs AS (
  SELECT pollutant, site_code, min(y) AS first_year, max(y) AS last_year, count(*) AS years, sum(rows) AS rows
  FROM islands GROUP BY pollutant, site_code, g
), best_run AS (
  SELECT * FROM runs
  QUALIFY row_number() OVER (PARTITION BY pollutant, site_code ORDER BY years DESC, last_year DESC) = 1
), datasets AS (
  SELECT a.* FROM attached a JOIN best_run b ON a.pollutant = b.pollutant AND a.site_code = b.site_code
  WHERE year(a.ts) BETWEEN b.first_year AND b.last_year
), ds AS (
  SELECT * FROM datasets WHERE pollutant = '88101'
), clip AS (
  SELECT * FROM ds WHERE value < (SELECT avg(value) + 10 * stddev_samp(value) FROM ds)
)
