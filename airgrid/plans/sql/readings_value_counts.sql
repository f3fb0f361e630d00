-- uses: _chain
SELECT 'site' AS dim, site_code AS value, count(*)::BIGINT AS rows FROM valid GROUP BY site_code
UNION ALL SELECT 'parameter', parameter_name, count(*) FROM valid GROUP BY parameter_name
UNION ALL SELECT 'year', CAST(year(ts) AS VARCHAR), count(*) FROM valid GROUP BY year(ts)
UNION ALL SELECT 'month', CAST(month(ts) AS VARCHAR), count(*) FROM valid GROUP BY month(ts)
UNION ALL SELECT 'hour', CAST(hour(ts) AS VARCHAR), count(*) FROM valid GROUP BY hour(ts)
