-- uses: _features
, sp AS (
  SELECT site_code, ts, row_number() OVER (PARTITION BY site_code ORDER BY ts) AS i, count(*) OVER (PARTITION BY site_code) AS n
  FROM features
)
SELECT site_code, ts, CAST(ntile(3) OVER (PARTITION BY site_code ORDER BY ts) AS INTEGER) AS fold
FROM sp WHERE i <= floor(0.8 * n)
