WITH tags AS (
  SELECT page_id,
    list_filter(regexp_extract_all(html, '(?i)<a\b[^>]*>'), lambda t: regexp_matches(t, '(?i)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)')) AS a
  FROM listing_pages
), pos AS (
  SELECT page_id, unnest(a) AS tag, unnest(generate_series(1, len(a))) AS position FROM tags
), val AS (
  SELECT page_id, position, regexp_extract(tag, '(?i)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 1) AS raw FROM pos
)
, links AS (
SELECT page_id, CAST(position AS INTEGER) AS position,
  CASE WHEN starts_with(raw, '"') OR starts_with(raw, '''') THEN substring(raw, 2, length(raw) - 2) ELSE raw END AS href
FROM val
WHERE contains(CASE WHEN starts_with(raw, '"') OR starts_with(raw, '''') THEN substring(raw, 2, length(raw) - 2) ELSE raw END, 'hourly')
), named AS (
  SELECT string_split(href, '/')[-1] AS name FROM links
), p AS (
  SELECT
  split_part(name, '.', 1) AS stem,
  CASE WHEN len(string_split(split_part(name, '.', 1), '_')) >= 2 THEN string_split(split_part(name, '.', 1), '_')[2] END AS token,
  CASE WHEN regexp_full_match(string_split(split_part(name, '.', 1), '_')[-1], '[0-9]+')
       THEN TRY_CAST(string_split(split_part(name, '.', 1), '_')[-1] AS INTEGER) END AS year
  FROM named
), m AS (
  SELECT stem, token, CASE token WHEN '44201' THEN 'Ozone' WHEN '42401' THEN 'SO2' WHEN '42101' THEN 'CO' WHEN '42602' THEN 'NO2'
    WHEN '88101' THEN 'PM2.5/FEM Mass' WHEN '88502' THEN 'PM2.5 non FRM/FEM Mass' WHEN '81102' THEN 'PM10 Mass'
    WHEN 'SPEC' THEN 'PM2.5 Speciation' WHEN 'RH' THEN 'RelHumPress' ELSE token END AS measurement, year FROM p WHERE year IS NOT NULL
)
SELECT DISTINCT stem, token, measurement, year, 'https://airfiles.example.invalid/files/' || stem || '.zip' AS link
FROM m
WHERE year BETWEEN 2010 AND 2017
  AND measurement IN ('Ozone', 'SO2', 'CO', 'NO2', 'PM2.5/FEM Mass', 'PM2.5 non FRM/FEM Mass', 'PM10 Mass',
                      'PM2.5 Speciation', 'WIND', 'TEMP', 'PRESS', 'RelHumPress')
  AND stem NOT IN (SELECT split_part(name, '.', 1) FROM landed_files WHERE folder = 'compressed')
