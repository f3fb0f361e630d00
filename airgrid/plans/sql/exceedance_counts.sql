-- uses: _chain
, hits AS (
  SELECT 'low_pressure' AS rule, site_code, year(ts) AS y, month(ts) AS m FROM excluded WHERE pressure < 72500
  UNION ALL SELECT 'high_wind', site_code, year(ts), month(ts) FROM excluded WHERE wind_speed > 92.5
)
SELECT rule, site_code, CAST(NULL AS INTEGER) AS year, CAST(NULL AS INTEGER) AS month, count(*)::BIGINT AS rows FROM hits GROUP BY rule, site_code
UNION ALL SELECT rule, site_code, CAST(y AS INTEGER), CAST(NULL AS INTEGER), count(*) FROM hits GROUP BY rule, site_code, y
UNION ALL SELECT rule, site_code, CAST(y AS INTEGER), CAST(m AS INTEGER), count(*) FROM hits GROUP BY rule, site_code, y, m
