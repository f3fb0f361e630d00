WITH p AS (
  SELECT name, folder,
  split_part(name, '.', 1) AS stem,
  CASE WHEN len(string_split(split_part(name, '.', 1), '_')) >= 2 THEN string_split(split_part(name, '.', 1), '_')[2] END AS token,
  CASE WHEN regexp_full_match(string_split(split_part(name, '.', 1), '_')[-1], '[0-9]+')
       THEN TRY_CAST(string_split(split_part(name, '.', 1), '_')[-1] AS INTEGER) END AS year
  FROM landed_files
)
SELECT name, folder, stem, token, CASE token WHEN '44201' THEN 'Ozone' WHEN '42401' THEN 'SO2' WHEN '42101' THEN 'CO' WHEN '42602' THEN 'NO2'
    WHEN '88101' THEN 'PM2.5/FEM Mass' WHEN '88502' THEN 'PM2.5 non FRM/FEM Mass' WHEN '81102' THEN 'PM10 Mass'
    WHEN 'SPEC' THEN 'PM2.5 Speciation' WHEN 'RH' THEN 'RelHumPress' ELSE token END AS measurement, year,
  'https://airfiles.example.invalid/files/' || stem || '.zip' AS link
FROM p
