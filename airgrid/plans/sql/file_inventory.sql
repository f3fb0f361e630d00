WITH p AS (
  SELECT name,
  split_part(name, '.', 1) AS stem,
  CASE WHEN len(string_split(split_part(name, '.', 1), '_')) >= 2 THEN string_split(split_part(name, '.', 1), '_')[2] END AS token,
  CASE WHEN regexp_full_match(string_split(split_part(name, '.', 1), '_')[-1], '[0-9]+')
       THEN TRY_CAST(string_split(split_part(name, '.', 1), '_')[-1] AS INTEGER) END AS year
  FROM landed_files WHERE folder = 'interim' AND starts_with(name, 'hourly_')
), u AS (SELECT * FROM p WHERE token IS NOT NULL AND year IS NOT NULL)
SELECT token, CAST(NULL AS INTEGER) AS year, count(*)::BIGINT AS files FROM u GROUP BY token
UNION ALL
SELECT CAST(NULL AS VARCHAR), year, count(*)::BIGINT FROM u GROUP BY year
