-- uses: _chain
SELECT site_code, CAST(year(ts) AS INTEGER) AS year, count(*) FILTER (WHERE wind_speed IS NULL)::BIGINT AS missing, count(*)::BIGINT AS rows
FROM joined GROUP BY site_code, year(ts) HAVING count(*) FILTER (WHERE wind_speed IS NULL) > 0
