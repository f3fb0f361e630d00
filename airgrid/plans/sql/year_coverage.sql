-- uses: _chain
, series AS (SELECT DISTINCT pollutant, site_code FROM attached),
counts AS (SELECT pollutant, site_code, year(ts) AS year, count(*) AS rows FROM attached GROUP BY ALL)
SELECT s.pollutant, s.site_code, CAST(y.year AS INTEGER) AS year, c.rows::BIGINT AS rows
FROM series s CROSS JOIN range(2010, 2018) y(year)
LEFT JOIN counts c ON c.pollutant = s.pollutant AND c.site_code = s.site_code AND c.year = y.year
